SELECT pickup_hour, congestion_era, trips, avg_fare
FROM ($gold_export) WHERE table_name = 'gold_demand_by_hour'
