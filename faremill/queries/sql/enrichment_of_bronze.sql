-- Each row of `bronze`, valid or not, in Silver's columns, with the rules that it breaks.
SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, payment_type,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge,
    ifnull(cbd_congestion_fee, 0) AS cbd_congestion_fee, _source_file, trip_duration_min,
    hour(pickup_datetime) AS pickup_hour,
    strftime(pickup_datetime, '%A') AS pickup_day_of_week,
    date_trunc('month', pickup_datetime)::TIMESTAMP AS pickup_month,
    IF(year(pickup_datetime) >= 2025, 'after', 'before') AS congestion_era,
    origin.zone_name AS pickup_zone, origin.borough AS pickup_borough,
    destination.zone_name AS dropoff_zone, destination.borough AS dropoff_borough,
    broken
FROM ($rules_of_bronze)
LEFT JOIN zones AS origin ON origin.locationid = pulocationid
LEFT JOIN zones AS destination ON destination.locationid = dolocationid
