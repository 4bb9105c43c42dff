SELECT congestion_era, trips, avg_fare, avg_tip, avg_distance, avg_duration_min, avg_congestion_fee
FROM ($gold_export) WHERE table_name = 'gold_congestion_impact'
