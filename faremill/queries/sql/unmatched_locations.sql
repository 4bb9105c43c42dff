WITH silver AS ($silver_build),
ends AS (
    SELECT 'pickup' AS trip_end, pickup_location_id AS location_id, pickup_datetime
    FROM silver WHERE pickup_borough IS NULL
    UNION ALL
    SELECT 'dropoff', dropoff_location_id, pickup_datetime FROM silver WHERE dropoff_borough IS NULL
)
SELECT trip_end, location_id,
    CASE WHEN location_id IS NULL THEN 'null_id'
         WHEN location_id IN (SELECT locationid FROM zones) THEN 'no_borough'
         ELSE 'not_listed' END AS reason,
    count(*) AS trips, count(*) / (SELECT count(*) FROM silver) AS share_of_trips,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ends
GROUP BY trip_end, location_id
