SELECT * EXCLUDE (source_file), NULL::DOUBLE AS cbd_congestion_fee, source_file AS _source_file
FROM trips_2024
