-- The rows and trips of each report of `silver`, empty ones included.
SELECT table_name, count(trips) AS row_count, coalesce(sum(trips), 0)::BIGINT AS trips
FROM unnest(['gold_congestion_impact', 'gold_demand_by_hour', 'gold_revenue_by_borough',
             'gold_top_routes']) AS names(table_name)
LEFT JOIN ($reports_of_silver) USING (table_name)
GROUP BY table_name
