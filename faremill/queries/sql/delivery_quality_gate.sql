WITH bronze AS (SELECT *, source_file AS _source_file, delivered_at AS part FROM trip_deliveries),
judged AS (
    SELECT * RENAME (part AS delivered_at),
        CASE WHEN NOT source_file GLOB 'yellow_tripdata_*.parquet' THEN 'ignored'
             WHEN removed_share > 0.30 THEN 'blocked'
             WHEN unmatched_share > 0.01 THEN 'warning'
             ELSE 'passed' END AS verdict
    FROM ($yield_of_bronze)
)
SELECT *, verdict IN ('passed', 'warning') AND NOT EXISTS (
    FROM judged AS newer
    WHERE newer.source_file = judged.source_file AND newer.delivered_at > judged.delivered_at
        AND newer.verdict IN ('passed', 'warning')) AS to_load
FROM judged
