WITH silver AS ($silver_build)
SELECT * FROM ($reports_of_silver)
