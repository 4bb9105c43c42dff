WITH studied AS (
    SELECT *, floor((pickup_datetime::DATE - DATE '2025-01-01') / 7)::BIGINT AS week
    FROM ($trips_with_liability)
    WHERE pickup_datetime >= '2024-10-01' AND pickup_datetime < '2025-04-01'
),
periods AS (
    SELECT congestion_era, week,
        count(*) FILTER (liable) AS liable_trips,
        count(*) FILTER (NOT liable) AS other_trips,
        liable_trips / nullif(other_trips, 0) AS trips_ratio,
        (sum(trip_distance) FILTER (liable) / sum(trip_duration_min) FILTER (liable))
            / (sum(trip_distance) FILTER (NOT liable) / sum(trip_duration_min) FILTER (NOT liable))
            AS speed_ratio
    FROM studied
    GROUP BY GROUPING SETS (congestion_era, week)
),
baseline AS (FROM periods WHERE congestion_era = 'before')
SELECT week, liable_trips, other_trips,
    trips_ratio / (SELECT nullif(trips_ratio, 0) FROM baseline) AS trips_effect,
    speed_ratio / (SELECT speed_ratio FROM baseline) AS speed_effect
FROM periods
WHERE week IS NOT NULL
