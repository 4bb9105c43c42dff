SELECT _source_file, congestion_era, count(*) AS trips FROM ($silver_build) GROUP BY ALL
