WITH tested AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (tip_amount < 0) AS negative_tip,
        count(*) FILTER (cbd_congestion_fee > 0 AND year(tpep_pickup_datetime) < 2025)
            AS fee_before_start,
        count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS missing_location,
        count(*) FILTER (total_amount < fare_amount) AS total_below_fare,
        count(*) FILTER (abs(total_amount - list_sum([0, fare_amount, extra, tip_amount,
            tolls_amount, congestion_surcharge, cbd_congestion_fee])) > 0.005) AS total_mismatch
    FROM ($raw_file_scan)
)
SELECT condition_name, bad_rows, total_rows, bad_rows = 0 AS passed
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME condition_name VALUE bad_rows)
