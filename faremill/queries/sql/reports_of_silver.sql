-- The four reports of `silver`, stacked. Amounts are added in whole millionths, which doubles hold
-- exactly, so that a mean on half a cent does not depend on the order of rows.
WITH trips AS (
    SELECT *, round(fare_amount * 1e6) AS fare, round(tip_amount * 1e6) AS tip,
        round(total_amount * 1e6) AS total, round(trip_distance * 1e6) AS miles,
        round(cbd_congestion_fee * 1e6) AS fee
    FROM silver
),
members AS (
    SELECT 'gold_congestion_impact' AS table_name, congestion_era,
        fare, tip, miles, trip_duration_min, fee
    FROM trips WHERE pickup_borough = 'Manhattan'
    UNION ALL BY NAME
    SELECT 'gold_demand_by_hour' AS table_name, congestion_era, pickup_hour, fare FROM trips
    UNION ALL BY NAME
    SELECT 'gold_revenue_by_borough' AS table_name, congestion_era, pickup_borough, total
    FROM trips WHERE pickup_borough IS NOT NULL
    UNION ALL BY NAME
    SELECT 'gold_top_routes' AS table_name, pickup_zone, dropoff_zone, fare
    FROM trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
)
SELECT table_name, congestion_era, pickup_hour, pickup_borough, pickup_zone, dropoff_zone,
    count(*) AS trips,
    round(sum(fare) / 1e6 / count(fare), 2) AS avg_fare,
    round(sum(tip) / 1e6 / count(tip), 2) AS avg_tip,
    round(sum(miles) / 1e6 / count(miles), 2) AS avg_distance,
    round(sum(trip_duration_min) / count(trip_duration_min), 1) AS avg_duration_min,
    round(sum(fee) / 1e6 / count(fee), 3) AS avg_congestion_fee,
    round(sum(total) / 1e6, 2) AS total_revenue,
    round(sum(total) / 1e6 / count(total), 2) AS avg_revenue_per_trip
FROM members
GROUP BY table_name, congestion_era, pickup_hour, pickup_borough, pickup_zone, dropoff_zone
QUALIFY table_name != 'gold_top_routes'
    OR row_number() OVER (
        PARTITION BY table_name ORDER BY count(*) DESC, pickup_zone, dropoff_zone) <= 20
