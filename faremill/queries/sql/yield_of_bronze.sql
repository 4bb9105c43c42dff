-- Per file and `part` of `bronze`: the shares of rows removed and of trips without a borough.
SELECT _source_file AS source_file, part, count(*) AS raw_rows,
    count(*) FILTER (len(broken) = 0) AS valid_rows,
    (raw_rows - valid_rows) / raw_rows AS removed_share,
    count(*) FILTER (len(broken) = 0 AND borough IS NULL) / greatest(valid_rows, 1)
        AS unmatched_share
FROM ($rules_of_bronze) LEFT JOIN zones ON locationid = pulocationid
GROUP BY _source_file, part
