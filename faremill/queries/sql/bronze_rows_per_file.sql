SELECT _source_file, row_number() OVER (ORDER BY _source_file)::INT AS file_no,
    count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ($raw_file_scan)
GROUP BY _source_file
