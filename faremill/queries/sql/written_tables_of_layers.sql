-- The six tables of a gated run over `bronze` and `silver`, and whether it gets to write each.
SELECT table_name, sizes.row_count, trips, status = 'built' AS written, run_ok
FROM ($table_sizes_of_layers) AS sizes JOIN ($steps_of_layers) ON step = sizes.layer
