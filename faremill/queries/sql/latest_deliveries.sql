-- The rows of the latest delivery of each monthly file.
SELECT * RENAME (source_file AS _source_file)
FROM trip_deliveries
WHERE starts_with(source_file, 'yellow_tripdata_') AND ends_with(source_file, '.parquet')
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
