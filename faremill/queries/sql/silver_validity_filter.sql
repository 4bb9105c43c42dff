WITH bronze AS ($raw_file_scan)
SELECT * EXCLUDE (broken) FROM ($rules_of_bronze) WHERE len(broken) = 0
