WITH bronze AS ($raw_file_scan), silver AS ($silver_of_bronze),
given AS (SELECT 0.30::DOUBLE AS max_removed_share, true AS has_fee_column)
SELECT * FROM ($steps_of_layers)
