"""Data profiling for raw files and layers: row counts, schemas, nulls and summary averages.

Unpartitioned windows are used only on small tables, such as those with one row per file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    row_number,
)

from faremill.columns import ERA, SOURCE_FILE, quoted, get_record_columns
from faremill.functions.file_names import is_monthly_file
from faremill.functions.numbers import round_binary, exact_sum_and_count, tally_mean
from faremill.operators.cleaning import FEE_COLUMN, with_fee_column
from faremill.operators.joins import materialize_lookup
from faremill.operators.ranks import build_rank_order, top_k
from faremill.settings import DEFAULTS, Settings


def count_raw_file_rows(
    listing: DataFrame, raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows in each listed monthly file, reporting 0 for empty files."""
    monthly_files = listing.filter(is_monthly_file(SOURCE_FILE, settings.file_prefix))
    counts = monthly_files.join(raw.groupBy(SOURCE_FILE).count(), SOURCE_FILE, "left")
    return counts.selectExpr(
        f"{SOURCE_FILE} AS file_name", "coalesce(count, 0) AS row_count"
    )


def detect_schema_drift(file_schemas: DataFrame) -> DataFrame:
    """Label each file's columns as ``added``, ``retyped`` or ``same`` relative to the previous file.

    ``file_schemas`` is the output of a source's ``file_schemas`` method.
    """
    file_keys = [name for name in file_schemas.columns if name != "columns"]
    file_window = Window.orderBy("source_file", *file_keys)
    previous_schema = map_from_entries(lag("columns").over(file_window))
    columns = file_schemas.withColumn("previous", previous_schema).select(
        *file_keys, "previous", posexplode("columns")
    )
    return columns.selectExpr(
        *file_keys,
        "col.column_name",
        "pos + 1 AS column_no",
        "col.data_type",
        """CASE WHEN previous IS NULL THEN NULL
                WHEN NOT map_contains_key(previous, col.column_name) THEN 'added'
                WHEN previous[col.column_name] != col.data_type THEN 'retyped'
                ELSE 'same' END AS drift""",
    )


def count_rows_per_file(bronze: DataFrame) -> DataFrame:
    """Return each file's position in name order, its row count, and the total across all files."""
    counts = bronze.groupBy(SOURCE_FILE).agg(count("*").alias("row_count"))
    return counts.selectExpr(
        SOURCE_FILE,
        f"row_number() OVER (ORDER BY {SOURCE_FILE}) AS file_no",
        "row_count",
        "sum(row_count) OVER () AS total_rows",
    )


def profile_nulls(bronze: DataFrame, column: str = FEE_COLUMN) -> DataFrame:
    """Count a column's null and non-null values per file, showing which file introduced it."""
    per_file = with_fee_column(bronze).groupBy(SOURCE_FILE)
    return per_file.agg(
        count(column).alias("has_value"), count_if(isnull(column)).alias("is_null")
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile raw columns per file: null count, exact distinct count, and float/timestamp ranges.

    Counts are pre-aggregated before the shuffle and keyed by value rather than by file alone, so
    neither a large file nor a dominant value causes skew. Columns of the same type share a scan.
    """
    dtypes = dict(bronze.dtypes)
    columns_by_type: dict[str, list[str]] = {}
    for name in get_record_columns(bronze):
        columns_by_type.setdefault(dtypes[name], []).append(name)

    # Every value is hashed with its file and column, so encode both as integers instead of names.
    file_names = bronze.select(SOURCE_FILE).distinct()
    file_ids = materialize_lookup(
        file_names.withColumn("_file_id", monotonically_increasing_id())
    )
    with_file_ids = bronze.join(file_ids, SOURCE_FILE)
    profiles = (
        _profile_columns_of_type(with_file_ids, dtype, columns)
        for dtype, columns in columns_by_type.items()
    )
    return file_ids.join(reduce(DataFrame.union, profiles), "_file_id").drop("_file_id")


def _profile_columns_of_type(
    with_file_ids: DataFrame, dtype: str, columns: list[str]
) -> DataFrame:
    row_values = array(*map(quoted, columns))
    unpivoted = with_file_ids.select(
        "_file_id", posexplode(row_values).alias("position", "value")
    )
    value_counts = unpivoted.groupBy("_file_id", "position", "value").count()
    numeric_expr = "value" if dtype in ("double", "float") else "NULL"
    timestamp_expr = "value" if dtype.startswith("timestamp") else "NULL"
    return value_counts.groupBy(
        "_file_id", lit(columns)[col("position")].alias("column_name")
    ).agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr(f"min(double({numeric_expr})) AS min_value"),
        expr(f"max(double({numeric_expr})) AS max_value"),
        expr(f"min(CAST({timestamp_expr} AS timestamp_ntz)) AS min_time"),
        expr(f"max(CAST({timestamp_expr} AS timestamp_ntz)) AS max_time"),
    )


def count_trips_by_era(silver: DataFrame) -> DataFrame:
    """Count citywide trips before and after the fee start."""
    return silver.groupBy(ERA).agg(count("*").alias("trips"))


def top_boroughs(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` pickup boroughs by trip count; unmatched pickups form their own group."""
    boroughs = silver.groupBy("pickup_borough").agg(count("*").alias("trips"))
    rank = row_number().over(
        Window.orderBy(build_rank_order("trips", ["pickup_borough"]))
    )
    return top_k(boroughs, "trips", ["pickup_borough"], k).select(
        rank.alias("place"), "*"
    )


def average_fee_by_era(silver: DataFrame) -> DataFrame:
    """Compute the mean fee per era, which should be about 0 before the fee start."""
    fees = silver.groupBy(ERA).agg(exact_sum_and_count(FEE_COLUMN).alias("fee"))
    return fees.groupBy(ERA).agg(round_binary(tally_mean("fee"), 3).alias("avg_fee"))


def overall_averages(silver: DataFrame) -> DataFrame:
    """Return one row with the mean fare and distance across all trips."""
    sums = silver.agg(
        exact_sum_and_count("fare_amount").alias("fare"),
        exact_sum_and_count("trip_distance").alias("distance"),
    )
    return sums.agg(
        *(
            round_binary(tally_mean(name), 2).alias(f"avg_{name}")
            for name in sums.columns
        )
    )
