SELECT _source_file, cbd_congestion_fee, count(*) AS trips FROM ($silver_build) GROUP BY ALL
