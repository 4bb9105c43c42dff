-- The 13 steps of a refresh that would store `bronze` and `silver`, under `given`.
WITH checks AS (SELECT DISTINCT layer, check_name, check_mode, passed FROM ($checks_of_layers)),
layers(layer, position, row_count) AS (
    SELECT 'bronze', 1, count(*) FROM bronze
    UNION ALL SELECT 'silver', 2, count(*) FROM silver
    UNION ALL SELECT 'gold', 3, count(*) FROM ($reports_of_silver)
),
progress AS (
    SELECT *, (SELECT min(position) FROM checks JOIN layers USING (layer)
               WHERE check_mode = 'blocking' AND NOT passed) AS stop
    FROM layers
)
SELECT layer AS step, layer, IF(position > stop, 'skipped', 'built') AS status,
    IF(position > stop, NULL, row_count) AS row_count, stop IS NULL AS run_ok
FROM progress
UNION ALL
SELECT check_name, layer, IF(position > stop, 'skipped', IF(passed, 'passed', 'failed')),
    NULL, stop IS NULL
FROM checks JOIN progress USING (layer)
