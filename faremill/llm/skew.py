"""Joins and prefix sums for skewed data, where one key may account for a large share of rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from faremill.operators.joins import fits_broadcast
from faremill.sources.scratch import Workspace, materialize

# Executors also hold Python workers and long texts, so use a fraction of the usual broadcast limit.
BROADCAST_FRACTION = 0.25
# Keys with more rows than this are hot keys, whose row numbering is distributed across all tasks.
REPEATS_PER_TASK = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat, materialized table if its measured size is small enough."""
    return broadcast(df) if fits_broadcast(df, BROADCAST_FRACTION) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a flat, materialized lookup with few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise each key is salted by
    ``salt_by`` across all partitions, and lookup rows are replicated only for the salts that
    occur, which avoids replicating rare keys. In that case ``df`` is read twice.
    """
    if fits_broadcast(lookup, BROADCAST_FRACTION):
        return df.join(broadcast(lookup), join_key, how)
    num_salts = get_shuffle_partitions(df)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def join_with_row_number(
    df: DataFrame, lookup: DataFrame, keys: list[str], max_count: int
) -> DataFrame:
    """Join to a flat, materialized lookup and add ``repeat``, the row number within each key.

    The lookup has one row per key, with a ``count`` of that key's rows no greater than
    ``max_count``. Row numbers start at 0 and their order is unspecified. Hot keys are split off
    before the shuffle and salted, and each salt is offset by the row count of the preceding salts.
    """

    def row_index_within(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(lit(0))) - 1
        )

    def join_and_number(unskewed: DataFrame) -> DataFrame:
        return unskewed.join(lookup, keys).withColumn("repeat", row_index_within(*keys))

    if max_count <= REPEATS_PER_TASK:
        return join_and_number(df)
    hot_keys = broadcast_if_small(
        materialize(lookup.filter(col("count") > REPEATS_PER_TASK))
    )
    salt = pmod(
        xxhash64(monotonically_increasing_id()), lit(get_shuffle_partitions(df))
    )
    # Materialize so that both uses below and any retried task see the same salts.
    salted = materialize(df.join(hot_keys, keys).withColumn("_salt", salt))
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_salt")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy(*keys, "_salt")
        .count()
        .select(*keys, "_salt", offset.alias("repeat"))
    )
    return (
        salted.join(salt_offsets, [*keys, "_salt"])
        .withColumn("repeat", col("repeat") + row_index_within(*keys, "_salt"))
        .drop("_salt")
        .unionByName(join_and_number(df.join(hot_keys, keys, "anti")))
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_results(
    df: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to an arbitrary DataFrame without column name collisions.

    ``join_keys`` maps columns of ``results`` to the expressions they must equal in ``df``.
    ``build_columns`` receives the matching result row as a struct and returns the columns to add.
    """
    temp_name = temp_column_name()
    match = col(temp_name)
    conditions = [match[key] == value for key, value in join_keys.items()]
    joined = df.join(results.select(struct("*").alias(temp_name)), conditions, "left")
    return joined.withColumns(build_columns(match)).drop(temp_name)


def with_prefix_sum(
    workspace: Workspace, materialized: DataFrame, order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``column``. ``order_by`` must have no ties.

    Rows are range-partitioned evenly and summed within each partition. Only the partition totals
    pass through a single task.
    """
    # Materialize so that both uses below and any retried task see the same partition boundaries.
    partitioned = workspace.store(
        materialized.repartitionByRange(*order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    totals = partitioned.groupBy("_slice").agg(F.sum(column).alias(column))
    offset = F.sum(column).over(Window.orderBy("_slice")) - col(column)
    local_sum = F.sum(column).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    ) - col(column)
    return (
        partitioned.join(
            broadcast(totals.select("_slice", offset.alias("before"))), "_slice"
        )
        .withColumn("before", col("before") + local_sum)
        .drop("_slice")
    )
