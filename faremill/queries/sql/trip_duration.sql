SELECT trip_duration_min, count(*) AS trips FROM ($silver_projection) GROUP BY ALL
