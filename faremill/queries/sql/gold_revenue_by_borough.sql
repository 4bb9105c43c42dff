SELECT pickup_borough, congestion_era, trips, total_revenue, avg_revenue_per_trip
FROM ($gold_export) WHERE table_name = 'gold_revenue_by_borough'
