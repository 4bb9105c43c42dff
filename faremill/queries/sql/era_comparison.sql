WITH figures AS (
    SELECT congestion_era,
        unnest(['trips', 'avg_fare', 'avg_duration_min', 'avg_congestion_fee']) AS metric,
        unnest([trips, avg_fare, avg_duration_min, avg_congestion_fee]) AS figure
    FROM ($gold_congestion_impact)
),
sides AS (
    SELECT metric,
        max(figure) FILTER (congestion_era = 'before') AS before_value,
        max(figure) FILTER (congestion_era = 'after') AS after_value
    FROM unnest(['trips', 'avg_fare', 'avg_duration_min', 'avg_congestion_fee']) AS names(metric)
    LEFT JOIN figures USING (metric)
    GROUP BY metric
)
SELECT *,
    IF(metric = 'avg_congestion_fee', NULL,
       (after_value - before_value) / nullif(before_value, 0) * 100) AS pct_change,
    IF(isnan(pct_change), 'NaN%', printf('%+.1f%%', pct_change)) AS change_text
FROM sides
