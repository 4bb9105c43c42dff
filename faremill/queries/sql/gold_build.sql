WITH silver AS ($silver_build)
SELECT *, (sum(row_count) OVER ())::BIGINT AS gold_rows_total FROM ($report_sizes_of_silver)
