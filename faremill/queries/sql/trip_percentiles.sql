SELECT pickup_borough, congestion_era, metric, len(sorted) AS trips,
    sorted[(50 * trips + 99) // 100] AS p50,
    sorted[(90 * trips + 99) // 100] AS p90,
    sorted[(99 * trips + 99) // 100] AS p99
FROM (SELECT pickup_borough, congestion_era, metric, list(amount ORDER BY amount) AS sorted
      FROM ($trip_metric_values) GROUP BY ALL)
