SELECT DISTINCT * EXCLUDE (_source_file) FROM ($raw_file_scan)
