WITH bronze AS ($raw_file_scan)
SELECT * EXCLUDE (pickup_hour, pickup_day_of_week, pickup_month, congestion_era, pickup_zone,
                  pickup_borough, dropoff_zone, dropoff_borough, broken)
FROM ($enrichment_of_bronze)
