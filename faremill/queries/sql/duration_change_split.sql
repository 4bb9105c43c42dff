WITH cells AS (
    SELECT pickup_location_id, dropoff_location_id, pickup_hour, congestion_era,
        count(*) AS n, avg(trip_duration_min) AS mean
    FROM ($silver_build)
    WHERE pickup_borough = 'Manhattan'
    GROUP BY ALL
)
SELECT count(*) AS cells,
    coalesce(sum(b.n), 0)::BIGINT AS trips_before, coalesce(sum(a.n), 0)::BIGINT AS trips_after,
    sum(b.mean * b.n) / sum(b.n) AS avg_before, sum(a.mean * a.n) / sum(a.n) AS avg_after,
    sum(a.mean * b.n) / sum(b.n) AS after_at_before_mix,
    sum(b.mean * a.n) / sum(a.n) AS before_at_after_mix
FROM cells AS b JOIN cells AS a USING (pickup_location_id, dropoff_location_id, pickup_hour)
WHERE b.congestion_era = 'before' AND a.congestion_era = 'after'
