SELECT file_name, count(_source_file) AS row_count
FROM raw_files LEFT JOIN ($raw_file_scan) ON _source_file = file_name
WHERE file_name GLOB 'yellow_tripdata_*.parquet'
GROUP BY ALL
