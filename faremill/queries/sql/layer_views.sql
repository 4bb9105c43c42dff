WITH silver AS ($silver_build), bronze AS ($raw_file_scan)
SELECT 'bronze_rows' AS question, count(*) AS answer FROM bronze
UNION ALL SELECT 'removed_rows', (SELECT count(*) FROM bronze) - count(*) FROM silver
UNION ALL SELECT 'pickup_zones', count(DISTINCT pickup_zone) FROM silver
UNION ALL SELECT 'silver_columns', 24
UNION ALL SELECT 'trips_outside_revenue', count(*) - count(pickup_borough) FROM silver
