WITH bronze AS ($raw_file_scan)
SELECT * EXCLUDE (trip_duration_min, broken), array_to_string(broken, ',') AS failed_rules
FROM ($rules_of_bronze)
WHERE len(broken) > 0
