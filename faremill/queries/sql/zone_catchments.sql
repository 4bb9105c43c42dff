WITH RECURSIVE flows AS (
    SELECT congestion_era, pickup_location_id AS origin, dropoff_location_id AS destination,
        count(*) AS trips
    FROM ($silver_build)
    WHERE origin != destination
    GROUP BY ALL
),
locations AS (
    SELECT congestion_era, location_id,
        first(destination ORDER BY trips DESC, destination) FILTER (origin = location_id)
            AS main_destination
    FROM (SELECT *, unnest([origin, destination]) AS location_id FROM flows)
    GROUP BY ALL
),
links(congestion_era, near, far) AS (
    FROM locations WHERE main_destination IS NOT NULL
    UNION SELECT congestion_era, main_destination, location_id FROM locations
),
reached(congestion_era, location_id, near) AS (
    SELECT congestion_era, location_id, location_id FROM locations
    UNION
    SELECT congestion_era, location_id, far FROM reached JOIN links USING (congestion_era, near)
)
SELECT congestion_era, location_id, main_destination, min(near) AS catchment_id,
    count(*) AS catchment_size
FROM locations JOIN reached USING (congestion_era, location_id)
GROUP BY ALL
