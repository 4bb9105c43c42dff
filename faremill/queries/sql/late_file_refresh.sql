WITH bronze AS ($bronze_file_upsert), silver AS ($silver_of_bronze),
given AS (SELECT 0.30::DOUBLE AS max_removed_share, true AS has_fee_column)
SELECT * FROM ($checks_of_layers)
WHERE check_name IN (SELECT step FROM ($steps_of_layers) WHERE status != 'skipped')
