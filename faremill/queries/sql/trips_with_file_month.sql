-- Silver with the first day of the month in each trip's file name, if there is one.
SELECT *,
    IF(regexp_full_match(right(_source_file, 15), '[0-9]{4}-[0-9]{2}\.parquet'),
       TRY_CAST(left(right(_source_file, 15), 7) || '-01' AS DATE), NULL) AS named
FROM ($silver_build)
