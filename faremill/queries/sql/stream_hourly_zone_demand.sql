SELECT date_trunc('hour', pickup_datetime) AS window_start, pickup_location_id,
    count(*) AS trips, sum(total_amount) AS revenue
FROM ($trips_with_file_month)
WHERE pickup_datetime::DATE BETWEEN named - 1 AND last_day(named) + 1
GROUP BY ALL
