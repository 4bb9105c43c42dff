SELECT _source_file, count(*) AS row_count, count(cbd_congestion_fee) AS fee_rows,
    sum(fare_amount) AS fare_total
FROM ($raw_file_scan)
GROUP BY ALL
