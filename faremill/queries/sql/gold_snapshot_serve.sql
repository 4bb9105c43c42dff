SELECT table_name,
    row_number() OVER (
        PARTITION BY table_name
        ORDER BY pickup_hour, total_revenue DESC, IF(pickup_zone IS NULL, 0, trips) DESC,
            pickup_borough, congestion_era, pickup_zone, dropoff_zone)::INT AS row_no,
    coalesce(pickup_hour::VARCHAR, pickup_borough, pickup_zone, congestion_era) AS label_1,
    IF(table_name = 'gold_congestion_impact', NULL, coalesce(congestion_era, dropoff_zone))
        AS label_2,
    trips
FROM ($gold_export)
