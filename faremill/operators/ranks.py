"""Running totals, exact percentiles and top-k queries that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    spark_partition_id,
)

from faremill.operators.joins import join_null_safe
from faremill.sources.scratch import materialize


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add per-group ``<col>_so_far`` (inclusive running sum) and ``<col>_total`` for ``sum_cols``.

    A window over the keys alone would put each group in one task. Instead, rows are evenly range
    partitioned, summed within each partition, and offset by the group's sums in earlier partitions.
    """
    # Materialize so that both uses below and any retried task see the same partition boundaries.
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("_slice")
    offsets = partition_sums.select(
        *keys,
        "_slice",
        *(
            (F.sum(name).over(cumulative_window) - col(name)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in sum_cols
    }
    return (
        join_null_safe(partitioned, offsets, [*keys, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    few_values: bool = False,
) -> DataFrame:
    """Compute each group's row count (``trips``) and exact percentiles (``p<percentile>``).

    Uses the nearest-rank method, without interpolation. Counts are pre-aggregated, so only distinct
    values are shuffled. ``value_col`` must not contain nulls. Set ``few_values`` to skip range
    partitioning when the column has low cardinality (at most a few thousand distinct values).
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    if few_values:
        group_window = Window.partitionBy(*keys)
        cumulative = counts.withColumns(
            {
                "n_so_far": F.sum("n").over(group_window.orderBy(value_col)),
                "n_total": F.sum("n").over(group_window),
            }
        )
    else:
        cumulative = add_running_totals(counts, keys, value_col, ["n"])
    percentile_exprs = (
        expr(
            f"min(IF(n_so_far * 100 >= n_total * {percentile}, {value_col}, NULL)) AS p{percentile}"
        )
        for percentile in percentiles
    )
    return cumulative.groupBy(*keys).agg(F.sum("n").alias("trips"), *percentile_exprs)


def build_rank_order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Build sort keys: ``measure`` descending, then ``tie_breakers`` ascending with nulls last."""
    return [desc(measure), *map(asc_nulls_last, tie_breakers)]


def top_k(
    df: DataFrame, measure: str, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps only its local top ``k``."""
    return df.orderBy(build_rank_order(measure, tie_breakers)).limit(k)
