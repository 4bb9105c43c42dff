WITH grid AS (
    SELECT IF(range < 168, 'before', 'after') AS congestion_era,
        strftime(DATE '2024-01-01' + (range // 24)::INT, '%A') AS pickup_day_of_week,
        range % 24 AS pickup_hour
    FROM range(336)
),
trips AS (SELECT *, payment_type = 1 AND tip_amount IS NOT NULL AS by_card FROM ($silver_build))
SELECT congestion_era, pickup_day_of_week, pickup_hour, count(fare_amount) AS trips,
    count(fare_amount) / nullif(sum(count(fare_amount)) OVER (PARTITION BY congestion_era), 0)
        AS share_of_era,
    60 * sum(trip_distance) / sum(trip_duration_min) AS speed_mph,
    sum(tip_amount) FILTER (by_card) / sum(fare_amount) FILTER (by_card) AS card_tip_rate
FROM grid LEFT JOIN trips USING (congestion_era, pickup_day_of_week, pickup_hour)
GROUP BY congestion_era, pickup_day_of_week, pickup_hour
