-- The load can only rise when a trip starts, so it is counted at every start.
WITH days AS (
    SELECT pickup_borough, pickup_datetime, dropoff_datetime,
        unnest(list_distinct([pickup_datetime::DATE, dropoff_datetime::DATE])) AS trip_date
    FROM ($silver_build)
),
pieces AS (
    SELECT pickup_borough, trip_date, greatest(pickup_datetime, trip_date) AS starts,
        least(dropoff_datetime, trip_date + 1) AS ends
    FROM days
),
loads AS (
    SELECT moment.*, count(*) FILTER (piece.starts <= moment.starts AND moment.starts < ends) AS n,
        sum(datediff('microsecond', piece.starts, ends)) / 3600e6 AS cab_hours
    FROM (SELECT DISTINCT pickup_borough, trip_date, starts FROM pieces) AS moment
    JOIN pieces AS piece ON piece.trip_date = moment.trip_date
        AND piece.pickup_borough IS NOT DISTINCT FROM moment.pickup_borough
    GROUP BY ALL
)
SELECT pickup_borough, trip_date, n AS peak_trips, starts AS peak_at, cab_hours
FROM loads
WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY pickup_borough, trip_date ORDER BY n DESC, starts) = 1
