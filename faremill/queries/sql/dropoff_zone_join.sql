SELECT dropoff_location_id, count(*) AS trips, dropoff_zone, dropoff_borough
FROM ($silver_build)
GROUP BY ALL
