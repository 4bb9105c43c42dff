-- Silver, with whether an end of the trip lies in the published district.
WITH district AS (
    SELECT coalesce(list(locationid), []) AS ids FROM district_zones WHERE locationid IS NOT NULL
)
SELECT * EXCLUDE (ids),
    list_contains(ids, pickup_location_id) OR list_contains(ids, dropoff_location_id) AS liable
FROM (SELECT *, (SELECT ids FROM district) AS ids FROM ($silver_build))
