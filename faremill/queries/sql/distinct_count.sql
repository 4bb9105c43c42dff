SELECT count(DISTINCT pickup_zone) AS distinct_count FROM ($silver_build)
