WITH published AS ($gold_export), rebuilt AS ($gold_incremental_update)
SELECT 'snapshot' AS side, * FROM (FROM published EXCEPT FROM rebuilt)
UNION ALL
SELECT 'rebuilt', * FROM (FROM rebuilt EXCEPT FROM published)
