WITH earlier AS (FROM trips_2025 UNION ALL BY NAME FROM trips_2024),
later AS (
    SELECT * EXCLUDE (delivered_at, correction_note) FROM trip_deliveries
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
),
versions AS (
    SELECT *, false AS is_new FROM earlier SEMI JOIN later USING (source_file)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM later SEMI JOIN earlier USING (source_file)
)
SELECT source_file, * EXCLUDE (source_file, is_new),
    count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM versions
GROUP BY ALL
HAVING old_copies != new_copies
