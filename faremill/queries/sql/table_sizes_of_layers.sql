-- The six tables that follow from `bronze` and `silver`, with their layer and size.
SELECT 'bronze' AS layer, 'bronze' AS table_name, count(*) AS row_count, NULL::BIGINT AS trips
FROM bronze
UNION ALL SELECT 'silver', 'silver', count(*), NULL FROM silver
UNION ALL SELECT 'gold', * FROM ($report_sizes_of_silver)
