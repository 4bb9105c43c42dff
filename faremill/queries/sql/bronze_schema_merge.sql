SELECT * EXCLUDE (source_file), source_file AS _source_file
FROM (FROM trips_2025 UNION ALL BY NAME FROM trips_2024 UNION ALL BY NAME FROM trips_prior)
