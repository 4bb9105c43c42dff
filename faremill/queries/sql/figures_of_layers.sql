-- The report of a refresh that would store `bronze` and `silver`, under `given`.
WITH gold AS ($report_sizes_of_silver),
figures(step, metric, metric_value) AS (
    SELECT check_name, metric, metric_value FROM ($checks_of_layers)
    UNION ALL SELECT 'bronze', 'rows', count(*) FROM bronze
    UNION ALL SELECT 'silver', 'rows', count(*) FROM silver
    UNION ALL SELECT 'gold', table_name, row_count FROM gold
    UNION ALL SELECT 'gold', 'gold_rows_total', sum(row_count) FROM gold
)
SELECT step, status, metric, metric_value, run_ok
FROM ($steps_of_layers) JOIN figures USING (step)
WHERE status != 'skipped'
