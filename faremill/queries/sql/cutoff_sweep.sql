WITH trips AS (
    SELECT pickup_datetime::DATE AS day, trip_duration_min
    FROM ($silver_build) WHERE pickup_borough = 'Manhattan'
),
cutoffs AS (SELECT DATE '2024-10-29' + range::INT AS cutoff_date FROM range(127))
SELECT cutoff_date,
    count(*) FILTER (day < cutoff_date) AS trips_before,
    count(*) FILTER (day >= cutoff_date) AS trips_after,
    avg(trip_duration_min) FILTER (day < cutoff_date) AS avg_duration_before,
    avg(trip_duration_min) FILTER (day >= cutoff_date) AS avg_duration_after,
    avg_duration_after / avg_duration_before AS duration_ratio
FROM cutoffs LEFT JOIN trips ON day BETWEEN cutoff_date - 28 AND cutoff_date + 27
GROUP BY cutoff_date
