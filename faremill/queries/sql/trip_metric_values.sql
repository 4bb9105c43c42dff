-- Silver with one row per trip and metric.
SELECT *, unnest(['fare_amount', 'trip_distance', 'trip_duration_min']) AS metric,
    unnest([fare_amount, trip_distance, trip_duration_min]) AS amount
FROM ($silver_build)
