WITH daily AS (
    SELECT pickup_borough, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
        sum(total_amount) AS revenue
    FROM ($silver_build)
    GROUP BY ALL
)
SELECT today.*,
    sum(IF(today.pickup_date - past.pickup_date < 7, past.trips, 0)) / 7 AS trips_7d_avg,
    max(IF(today.pickup_date - past.pickup_date = 7, past.trips, 0)) AS trips_week_before,
    sum(past.revenue) FILTER (last_day(past.pickup_date) = last_day(today.pickup_date))
        AS revenue_month_to_date
FROM daily AS today
JOIN daily AS past
    ON past.pickup_borough = today.pickup_borough AND past.pickup_date <= today.pickup_date
GROUP BY ALL
