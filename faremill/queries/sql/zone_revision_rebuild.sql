WITH bronze AS ($raw_file_scan),
old_build AS ($silver_of_bronze),
new_build AS (WITH zones AS ($zone_lookup_scan) SELECT * FROM ($silver_of_bronze)),
counts AS (SELECT (SELECT count(*) FROM bronze) AS raw, (SELECT count(*) FROM new_build) AS kept)
SELECT pickup_borough,
    count(*) FILTER (NOT revised) AS old_trips, count(*) FILTER (revised) AS new_trips,
    sum(IF(revised, 0, total_amount)) AS old_revenue, sum(IF(revised, total_amount, 0)) AS new_revenue,
    (SELECT kept <= raw AND (raw - kept) / greatest(raw, 1) <= 0.30 FROM counts) AS reconciles
FROM (SELECT *, false AS revised FROM old_build UNION ALL SELECT *, true FROM new_build)
GROUP BY pickup_borough
