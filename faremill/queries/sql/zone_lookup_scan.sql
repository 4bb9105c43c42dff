WITH split AS (
    SELECT line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM zone_lines
),
unquoted AS (
    SELECT [nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN written] AS fields
    FROM split
    WHERE len(written) = 4 AND array_to_string(written, ',') = line_text
)
SELECT fields[1]::BIGINT AS locationid, fields[2] AS borough, fields[3] AS zone_name,
    fields[4] AS service_zone
FROM unquoted
WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
