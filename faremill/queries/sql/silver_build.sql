WITH bronze AS ($raw_file_scan)
SELECT * FROM ($silver_of_bronze)
