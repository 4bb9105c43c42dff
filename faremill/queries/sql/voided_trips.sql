-- The n-th copy of a trip is voided if there is an n-th reversal of it.
WITH trips AS (
    SELECT congestion_era, pickup_borough, total_amount,
        {vendor: vendor_id, starts: pickup_datetime, ends: dropoff_datetime,
         origin: pickup_location_id, destination: dropoff_location_id, paid: total_amount} AS trip,
        row_number() OVER (PARTITION BY trip) AS copy
    FROM ($silver_build)
),
reversals AS (
    SELECT {vendor: vendorid, starts: tpep_pickup_datetime, ends: tpep_dropoff_datetime,
            origin: pulocationid, destination: dolocationid, paid: -total_amount} AS trip,
        row_number() OVER (PARTITION BY trip) AS copy, true AS voided
    FROM ($raw_file_scan)
    WHERE total_amount < 0
)
SELECT congestion_era, pickup_borough, count(*) AS trips, sum(total_amount) AS gross_revenue,
    count(voided) AS voided_trips, sum(IF(voided, total_amount, 0)) AS voided_revenue
FROM trips
LEFT JOIN reversals ON trips.trip IS NOT DISTINCT FROM reversals.trip AND trips.copy = reversals.copy
GROUP BY ALL
