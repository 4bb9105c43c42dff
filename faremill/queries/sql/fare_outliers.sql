WITH silver AS ($silver_build),
medians AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare
    FROM silver
    GROUP BY ALL
)
SELECT pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, fare_amount,
    median_fare, route_trips
FROM silver JOIN medians USING (pickup_location_id, dropoff_location_id)
WHERE route_trips >= 5 AND fare_amount > 2 * median_fare
