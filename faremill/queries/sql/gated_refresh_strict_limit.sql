WITH steps AS (
    WITH bronze AS ($raw_file_scan), silver AS ($silver_of_bronze),
    given AS (SELECT 0.10::DOUBLE AS max_removed_share, true AS has_fee_column)
    SELECT layer, status = 'built' AS rebuilt, run_ok FROM ($steps_of_layers) WHERE step = layer
),
first_run AS (
    WITH bronze AS ($rows_before_fee_column), silver AS ($silver_of_bronze)
    SELECT *, false AS rebuilt FROM ($table_sizes_of_layers)
),
second_run AS (
    WITH bronze AS ($raw_file_scan), silver AS ($silver_of_bronze)
    SELECT *, true AS rebuilt FROM ($table_sizes_of_layers)
)
SELECT table_name, row_count, trips, rebuilt, run_ok
FROM (FROM first_run UNION ALL FROM second_run) JOIN steps USING (layer, rebuilt)
