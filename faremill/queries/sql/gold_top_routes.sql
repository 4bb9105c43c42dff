SELECT pickup_zone, dropoff_zone, trips, avg_fare
FROM ($gold_export) WHERE table_name = 'gold_top_routes'
