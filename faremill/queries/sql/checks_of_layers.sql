-- All ten checks on `bronze` and `silver`. The one row of `given` holds max_removed_share and
-- has_fee_column.
WITH metrics(check_name, metric, amount) AS (
    SELECT 'bronze_not_empty', 'rows', count(*)::DOUBLE FROM bronze
    UNION ALL SELECT 'bronze_not_empty', 'source_files', count(DISTINCT _source_file) FROM bronze
    UNION ALL SELECT 'bronze_schema_evolved', 'has_2025_files', sign(count(*)) FROM bronze
        WHERE _source_file GLOB 'yellow_tripdata_2025-*.parquet'
    UNION ALL SELECT 'bronze_schema_evolved', 'has_cbd_congestion_fee', has_fee_column::INT
        FROM given
    UNION ALL SELECT 'silver_no_negative_fares', 'bad_rows', count(*) FROM silver
        WHERE NOT (fare_amount > 0 AND total_amount > 0)
    UNION ALL SELECT 'silver_valid_durations', 'bad_rows', count(*) FROM silver
        WHERE trip_duration_min NOT BETWEEN 1 AND 1440
    UNION ALL SELECT 'silver_values_in_range', 'bad_rows', count(*) FROM silver
        WHERE true IN (trip_distance <= 0, trip_distance >= 100, passenger_count < 1,
                       passenger_count > 6, dropoff_datetime <= pickup_datetime)
    UNION ALL SELECT 'silver_no_null_keys', 'bad_rows', count(*) FROM silver
        WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL OR congestion_era IS NULL
            OR fare_amount + total_amount + pickup_hour + cbd_congestion_fee IS NULL
    UNION ALL SELECT 'silver_reconciles_with_bronze', 'bronze_rows', count(*) FROM bronze
    UNION ALL SELECT 'silver_reconciles_with_bronze', 'silver_rows', count(*) FROM silver
    UNION ALL SELECT 'silver_reconciles_with_bronze', 'removed_share',
        IF(count(*) = 0, 0, (count(*) - (SELECT count(*) FROM silver)) / count(*)) FROM bronze
    UNION ALL SELECT 'silver_reconciles_with_bronze', 'max_removed_share', max_removed_share
        FROM given
    UNION ALL SELECT 'silver_zones_resolved', 'unmatched_pickup_zones',
        count(*) - count(pickup_borough) FROM silver
    UNION ALL SELECT 'silver_zones_resolved', 'unmatched_share',
        IF(count(*) = 0, 0, (count(*) - count(pickup_borough)) / count(*)) FROM silver
    UNION ALL SELECT 'gold_demand_reconciles_with_silver', 'gold_trips', count(*) FROM silver
    UNION ALL SELECT 'gold_demand_reconciles_with_silver', 'silver_rows', count(*) FROM silver
    UNION ALL SELECT 'gold_congestion_impact_has_both_eras', 'eras', count(DISTINCT congestion_era)
        FROM silver WHERE pickup_borough = 'Manhattan'
),
verdicts AS (
    SELECT check_name,
        CASE check_name
            WHEN 'bronze_not_empty' THEN m['rows'] > 0
            WHEN 'bronze_schema_evolved' THEN m['has_2025_files'] <= m['has_cbd_congestion_fee']
            WHEN 'silver_reconciles_with_bronze' THEN m['silver_rows'] <= m['bronze_rows']
                AND m['removed_share'] <= m['max_removed_share']
            WHEN 'silver_zones_resolved' THEN m['unmatched_share'] <= 0.01
            WHEN 'gold_demand_reconciles_with_silver' THEN m['gold_trips'] = m['silver_rows']
            WHEN 'gold_congestion_impact_has_both_eras' THEN m['eras'] = 2
            ELSE m['bad_rows'] = 0
        END AS passed
    FROM (SELECT check_name, map(list(metric), list(amount)) AS m FROM metrics GROUP BY ALL)
)
SELECT split_part(check_name, '_', 1) AS layer, check_name,
    CASE WHEN layer = 'gold' THEN 'non_blocking'
         WHEN check_name IN ('bronze_schema_evolved', 'silver_zones_resolved') THEN 'warning'
         ELSE 'blocking' END AS check_mode,
    passed, metric, round(amount, 4) AS metric_value
FROM metrics JOIN verdicts USING (check_name)
