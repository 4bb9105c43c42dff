SELECT pickup_day_of_week, count(*) AS trips FROM ($silver_build) GROUP BY ALL
