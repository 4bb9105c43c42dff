WITH amounts AS (
    SELECT congestion_era,
        unnest(['avg_fare', 'avg_tip', 'avg_distance', 'avg_duration_min', 'avg_congestion_fee'])
            AS metric,
        unnest([fare_amount, tip_amount, trip_distance, trip_duration_min, cbd_congestion_fee])
            AS amount,
        unnest([2, 2, 2, 1, 3]) AS places
    FROM ($silver_build)
    WHERE pickup_borough = 'Manhattan'
)
SELECT congestion_era, metric, sum(round(amount * 1e6)) / 1e6 / count(amount) AS unrounded,
    round(unrounded, places) AS rounded
FROM amounts
GROUP BY congestion_era, metric, places
