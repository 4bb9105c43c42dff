WITH bronze AS ($raw_file_scan),
variants AS (
    SELECT *, unnest(['none', 'fare', 'total', 'distance_low', 'distance_high', 'passengers',
                      'time_order', 'duration']) AS waived_rule
    FROM ($enrichment_of_bronze)
    WHERE pickup_borough = 'Manhattan'
)
SELECT waived_rule, congestion_era, count(*) AS trips, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(trip_duration_min) AS avg_duration_min
FROM variants
WHERE len(broken) = 0 OR broken = [waived_rule]
GROUP BY ALL
