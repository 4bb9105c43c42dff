WITH runs AS (
    (WITH bronze AS ($rows_before_fee_column), silver AS ($silver_of_bronze),
     given AS (SELECT 0.30::DOUBLE AS max_removed_share, false AS has_fee_column)
     SELECT 1 AS run_no, * FROM ($written_tables_of_layers))
    UNION ALL
    (WITH bronze AS ($raw_file_scan), silver AS ($silver_of_bronze),
     given AS (SELECT 0.10::DOUBLE AS max_removed_share, true AS has_fee_column)
     SELECT 2 AS run_no, * FROM ($written_tables_of_layers))
    UNION ALL
    (WITH bronze AS ($bronze_file_upsert), silver AS ($silver_of_bronze),
     given AS (SELECT 0.30::DOUBLE AS max_removed_share, true AS has_fee_column)
     SELECT 3 AS run_no, * FROM ($written_tables_of_layers))
)
SELECT runs.run_no, runs.table_name, kept.row_count, kept.trips, runs.run_ok
FROM runs ASOF JOIN (FROM runs WHERE written) AS kept
    ON runs.table_name = kept.table_name AND runs.run_no >= kept.run_no
