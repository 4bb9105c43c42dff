WITH runs AS (
    (WITH bronze AS ($rows_before_fee_column), silver AS ($silver_of_bronze),
     given AS (SELECT 0.30::DOUBLE AS max_removed_share, false AS has_fee_column)
     SELECT 1 AS run_no, * FROM ($figures_of_layers))
    UNION ALL
    (WITH bronze AS ($raw_file_scan), silver AS ($silver_of_bronze),
     given AS (SELECT 0.10::DOUBLE AS max_removed_share, true AS has_fee_column)
     SELECT 2 AS run_no, * FROM ($figures_of_layers))
    UNION ALL
    (WITH bronze AS ($raw_file_scan), silver AS ($silver_of_bronze),
     given AS (SELECT 0.30::DOUBLE AS max_removed_share, true AS has_fee_column)
     SELECT 3 AS run_no, * FROM ($figures_of_layers))
)
SELECT run_no, step, status, metric, metric_value,
    lag(metric_value) OVER (PARTITION BY step, metric ORDER BY run_no) AS previous_value, run_ok
FROM runs
