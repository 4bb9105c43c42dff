WITH stored AS (
    SELECT table_name, column_name,
        row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)::INT AS column_no,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE column_name != 'source_file'
),
files AS (
    SELECT *, lag(table_name) OVER (ORDER BY source_file, table_name) AS previous_table
    FROM (SELECT 'trips_prior' AS table_name, source_file FROM trips_prior
          UNION SELECT 'trips_2024', source_file FROM trips_2024
          UNION SELECT 'trips_2025', source_file FROM trips_2025)
)
SELECT files.table_name, source_file, own.column_name, own.column_no, own.data_type,
    CASE WHEN previous_table IS NULL THEN NULL
         WHEN earlier.data_type IS NULL THEN 'added'
         WHEN earlier.data_type = own.data_type THEN 'same'
         ELSE 'retyped' END AS drift
FROM files
JOIN stored AS own ON own.table_name = files.table_name
LEFT JOIN stored AS earlier
    ON earlier.table_name = previous_table AND earlier.column_name = own.column_name
