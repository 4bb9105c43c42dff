WITH bronze AS ($bronze_schema_merge),
quarters AS (
    SELECT year(pickup_datetime) * 10 + quarter(pickup_datetime) AS period,
        unnest(['trips', 'avg_fare', 'avg_distance', 'avg_duration_min']) AS metric,
        unnest([count(*), avg(fare_amount), avg(trip_distance), avg(trip_duration_min)]) AS figure
    FROM ($silver_of_bronze)
    WHERE pickup_borough = 'Manhattan'
    GROUP BY period
)
SELECT metric,
    coalesce(max(figure) FILTER (period = 20234), if_none) AS prior_before,
    coalesce(max(figure) FILTER (period = 20241), if_none) AS prior_after,
    coalesce(max(figure) FILTER (period = 20244), if_none) AS current_before,
    coalesce(max(figure) FILTER (period = 20251), if_none) AS current_after,
    current_after / nullif(current_before, 0) AS raw_ratio,
    prior_after / nullif(prior_before, 0) AS seasonal_ratio,
    raw_ratio / nullif(seasonal_ratio, 0) AS adjusted_ratio
FROM (VALUES ('trips', 0), ('avg_fare', NULL), ('avg_distance', NULL), ('avg_duration_min', NULL))
    AS metrics(metric, if_none)
LEFT JOIN quarters USING (metric)
GROUP BY metric, if_none
