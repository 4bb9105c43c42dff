SELECT round(sum(round(fare_amount * 1e6)) / 1e6 / count(*), 2) AS avg_fare,
    round(sum(round(trip_distance * 1e6)) / 1e6 / count(*), 2) AS avg_distance
FROM ($silver_build)
