SELECT congestion_era, pickup_location_id, dropoff_location_id, count(*) AS est_trips,
    (sum(count(*)) OVER (PARTITION BY congestion_era))::BIGINT AS era_trips
FROM ($silver_build)
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY congestion_era, pickup_location_id, dropoff_location_id
QUALIFY est_trips >= 0.0015::DOUBLE * era_trips
