WITH since_the_fee AS (
    SELECT *, cbd_congestion_fee > 0 AS charged,
        bool_or(charged) OVER (PARTITION BY vendor_id, pickup_datetime::DATE) AS telling
    FROM ($silver_build)
    WHERE congestion_era = 'after'
)
SELECT location_id, count(*) AS trips, count(*) FILTER (telling) AS telling_trips,
    count(*) FILTER (charged) AS charged_trips,
    IF(telling_trips >= 8, charged_trips / telling_trips >= 0.9, NULL) AS in_district
FROM (
    SELECT *, unnest(list_distinct([pickup_location_id, dropoff_location_id])) AS location_id
    FROM since_the_fee
)
GROUP BY location_id
