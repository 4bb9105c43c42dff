SELECT pickup_location_id, count(*) AS trips, pickup_zone, pickup_borough
FROM ($silver_build)
GROUP BY ALL
