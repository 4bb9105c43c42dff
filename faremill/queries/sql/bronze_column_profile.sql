WITH summaries AS (
    SELECT _source_file, count(*) AS row_count,
        {kind: typeof(min(COLUMNS(* EXCLUDE (_source_file)))),
         filled: count(COLUMNS(* EXCLUDE (_source_file))),
         different: count(DISTINCT COLUMNS(* EXCLUDE (_source_file))),
         low: min(COLUMNS(* EXCLUDE (_source_file)))::VARCHAR,
         high: max(COLUMNS(* EXCLUDE (_source_file)))::VARCHAR}
    FROM ($raw_file_scan)
    GROUP BY _source_file
)
SELECT _source_file, column_name, row_count, row_count - summary.filled AS null_count,
    summary.different AS distinct_count,
    IF(summary.kind = 'DOUBLE', summary.low, NULL)::DOUBLE AS min_value,
    IF(summary.kind = 'DOUBLE', summary.high, NULL)::DOUBLE AS max_value,
    IF(summary.kind = 'TIMESTAMP', summary.low, NULL)::TIMESTAMP AS min_time,
    IF(summary.kind = 'TIMESTAMP', summary.high, NULL)::TIMESTAMP AS max_time
FROM (UNPIVOT summaries ON COLUMNS(* EXCLUDE (_source_file, row_count))
      INTO NAME column_name VALUE summary)
