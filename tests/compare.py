"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(archive_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the archive's tables and return the result."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            if path.stem in sql:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{source}')"
                )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats use a relative tolerance, and NaN equals NaN."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        return a == b

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, archive_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(archive_dir, sql)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(actual, expected)
