-- Each row of `bronze` with its duration and the list of rules that it breaks.
SELECT *,
    datediff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_min,
    list_filter([
        IF(0 < fare_amount, NULL, 'fare'),
        IF(0 < total_amount, NULL, 'total'),
        IF(0 < trip_distance, NULL, 'distance_low'),
        IF(trip_distance < 100, NULL, 'distance_high'),
        IF(passenger_count BETWEEN 1 AND 6, NULL, 'passengers'),
        IF(tpep_pickup_datetime < tpep_dropoff_datetime, NULL, 'time_order'),
        IF(trip_duration_min BETWEEN 1 AND 1440, NULL, 'duration')
    ], lambda name: name IS NOT NULL) AS broken
FROM bronze
