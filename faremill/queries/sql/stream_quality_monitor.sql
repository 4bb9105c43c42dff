WITH bronze AS (SELECT *, vendorid AS part FROM ($raw_file_scan))
SELECT * RENAME (part AS vendorid),
    IF(removed_share > 0.30, 'alarm', IF(unmatched_share > 0.01, 'warning', 'ok')) AS status
FROM ($yield_of_bronze)
