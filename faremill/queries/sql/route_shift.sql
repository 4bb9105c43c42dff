WITH placed AS (
    SELECT pickup_borough, pickup_zone, dropoff_zone, congestion_era = 'after' AS later,
        count(*) AS trips,
        row_number() OVER (PARTITION BY pickup_borough, congestion_era
                           ORDER BY count(*) DESC, pickup_zone, dropoff_zone) AS place
    FROM ($silver_build)
    WHERE pickup_borough IS NOT NULL AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY pickup_borough, pickup_zone, dropoff_zone, congestion_era
)
SELECT pickup_borough, pickup_zone, dropoff_zone,
    max(IF(later, 0, trips)) AS trips_before, max(IF(later, trips, 0)) AS trips_after,
    max(place) FILTER (NOT later) AS place_before, max(place) FILTER (later) AS place_after
FROM placed
GROUP BY ALL
HAVING min(place) <= 20
