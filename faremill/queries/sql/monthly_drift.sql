WITH observed AS (SELECT _source_file AS file, metric, amount FROM ($trip_metric_values)),
pairs AS (
    SELECT file AS _source_file, lag(file) OVER (ORDER BY file) AS previous_file
    FROM (SELECT DISTINCT file FROM observed)
),
shares AS (
    SELECT _source_file, previous_file, metric,
        count(*) FILTER (file = _source_file) OVER whole AS trips,
        count(*) FILTER (file = previous_file) OVER whole AS previous_trips,
        count(*) FILTER (file = _source_file) OVER (whole ORDER BY amount) AS up_to,
        count(*) FILTER (file = previous_file) OVER (whole ORDER BY amount) AS previous_up_to
    FROM pairs JOIN observed ON file IN (_source_file, previous_file)
    WHERE previous_file IS NOT NULL
    WINDOW whole AS (PARTITION BY _source_file, metric)
)
SELECT _source_file, previous_file, metric, trips, previous_trips,
    max(abs(up_to / trips - previous_up_to / previous_trips)) AS max_gap
FROM shares
GROUP BY ALL
