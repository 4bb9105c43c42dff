WITH bronze AS ($raw_file_scan), silver AS ($enrichment_of_bronze),
given AS (SELECT 0.30::DOUBLE AS max_removed_share, true AS has_fee_column)
SELECT * EXCLUDE (layer) FROM ($checks_of_layers) WHERE layer = 'silver'
