WITH bronze AS ($bronze_file_upsert)
SELECT pickup_month, _source_file, count(*) AS trips, sum(total_amount) AS total_revenue,
    count(*) - count(pickup_borough) AS unmatched_pickups
FROM ($silver_of_bronze)
GROUP BY ALL
