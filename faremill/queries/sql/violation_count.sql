SELECT count(*) - count(dropoff_borough) AS bad_rows FROM ($silver_build)
