SELECT * EXCLUDE (_source_file), count(*) AS copies, count(DISTINCT _source_file) AS file_count,
    min(_source_file) AS first_file
FROM ($raw_file_scan)
GROUP BY ALL
HAVING copies > 1
