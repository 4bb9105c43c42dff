SELECT _source_file, count(*) FILTER (cbd_congestion_fee IS NOT NULL) AS has_value,
    count(*) FILTER (cbd_congestion_fee IS NULL) AS is_null
FROM ($raw_file_scan)
GROUP BY ALL
