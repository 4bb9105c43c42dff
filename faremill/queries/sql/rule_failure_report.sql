WITH bronze AS ($raw_file_scan),
tested AS (
    SELECT _source_file, vendorid, broken,
        unnest(['fare', 'total', 'distance_low', 'distance_high', 'passengers', 'time_order',
                'duration']) AS rule_name,
        unnest([fare_amount, total_amount, trip_distance, trip_distance, passenger_count,
                trip_duration_min, trip_duration_min]) AS tested_value
    FROM ($rules_of_bronze)
)
SELECT _source_file, vendorid, rule_name, count(*) AS row_count,
    count(*) FILTER (list_contains(broken, rule_name)) AS failed,
    count(*) FILTER (tested_value IS NULL) AS failed_on_null,
    count(*) FILTER (broken = [rule_name]) AS failed_alone
FROM tested
GROUP BY ALL
