SELECT (3 - bit_count(grouping(pickup_month, pickup_borough, pickup_zone)))::INT AS depth,
    pickup_month, pickup_borough, pickup_zone, count(*) AS trips,
    sum(total_amount) AS total_revenue, sum(cbd_congestion_fee) AS fee_total,
    count(DISTINCT pickup_datetime::DATE) AS active_days
FROM ($silver_build)
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_zone)
HAVING trips > 0
