WITH bronze AS ($bronze_file_upsert), silver AS ($silver_of_bronze)
SELECT * FROM ($reports_of_silver)
