SELECT max(trip_distance) AS longest_trip_miles FROM ($silver_build)
