SELECT pickup_borough, pickup_zone,
    count(*) FILTER (NOT later) AS trips_before, count(*) FILTER (later) AS trips_after,
    (trips_after - trips_before) / nullif(trips_before, 0) * 100 AS trips_pct_change,
    avg(fare_amount) FILTER (NOT later) AS avg_fare_before,
    avg(fare_amount) FILTER (later) AS avg_fare_after,
    60 * sum(trip_distance) FILTER (NOT later) / sum(trip_duration_min) FILTER (NOT later)
        AS speed_mph_before,
    60 * sum(trip_distance) FILTER (later) / sum(trip_duration_min) FILTER (later)
        AS speed_mph_after
FROM (SELECT *, congestion_era = 'after' AS later FROM ($silver_build))
GROUP BY pickup_borough, pickup_zone
