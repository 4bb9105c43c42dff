SELECT _source_file, datediff('month', named, pickup_month)::INT AS months_off, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY _source_file) AS share_of_file,
    count(*) FILTER ((year(named) >= 2025) != (congestion_era = 'after')) AS other_era_trips
FROM ($trips_with_file_month)
GROUP BY _source_file, months_off
