WITH bronze AS ($rows_before_fee_column), silver AS ($silver_of_bronze),
given AS (SELECT 0.30::DOUBLE AS max_removed_share, false AS has_fee_column)
SELECT * FROM ($steps_of_layers)
