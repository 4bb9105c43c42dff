SELECT congestion_era, pickup_borough, dropoff_borough, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY congestion_era, pickup_borough) AS share_of_origin,
    count(*) FILTER (cbd_congestion_fee > 0) AS charged_trips,
    sum(cbd_congestion_fee) AS fee_total
FROM ($silver_build)
GROUP BY congestion_era, pickup_borough, dropoff_borough
