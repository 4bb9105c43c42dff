WITH latest AS ($latest_deliveries)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM ($raw_file_scan) ANTI JOIN latest USING (_source_file)
