SELECT count(*) AS row_count FROM ($silver_build)
