"""Exact distribution statistics: percentiles, drift and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lag

from faremill.columns import ERA, ROUTE_COLUMNS, SOURCE_FILE, TRIP_METRICS
from faremill.operators.joins import materialize_lookup
from faremill.operators.ranks import exact_percentiles, add_running_totals
from faremill.sources.scratch import materialize

PERCENTILES = (50, 90, 99)


def unpivot_metrics(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot fare, distance and duration into ``metric`` and ``value`` columns."""
    return silver.unpivot(list(keys), list(TRIP_METRICS), "metric", "value")


def trip_percentiles(silver: DataFrame) -> DataFrame:
    """Compute the exact median and tail percentiles of each metric per pickup borough and era."""
    keys = ["pickup_borough", ERA]
    return exact_percentiles(
        unpivot_metrics(silver, keys), [*keys, "metric"], "value", PERCENTILES
    )


def file_drift(silver: DataFrame) -> DataFrame:
    """Measure each metric's distribution drift between consecutive files, ordered by name.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    values = unpivot_metrics(silver, [SOURCE_FILE])
    counts = materialize(values.groupBy(SOURCE_FILE, "metric", "value").count())
    file_names = counts.select(SOURCE_FILE).distinct()
    file_pairs = file_names.withColumn(
        "previous_file", lag(SOURCE_FILE).over(Window.orderBy(SOURCE_FILE))
    )
    pair_members = file_pairs.dropna().withColumn(
        "member", explode(array(SOURCE_FILE, "previous_file"))
    )

    group_keys = [SOURCE_FILE, "previous_file", "metric"]
    joined = counts.withColumnRenamed(SOURCE_FILE, "member").join(
        materialize_lookup(pair_members), "member"
    )
    pair_counts = joined.groupBy(*group_keys, "value").agg(
        expr("sum(IF(member = previous_file, 0, count)) AS new"),
        expr("sum(IF(member = previous_file, count, 0)) AS old"),
    )
    cumulative = add_running_totals(pair_counts, group_keys, "value", ["new", "old"])
    return cumulative.groupBy(group_keys).agg(
        F.sum("new").alias("trips"),
        F.sum("old").alias("previous_trips"),
        expr("max(abs(new_so_far / new_total - old_so_far / old_total)) AS max_gap"),
    )


def find_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_route_trips: int = 5
) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times their route's exact lower median fare."""
    route_trips = trips.filter(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )
    medians = exact_percentiles(
        route_trips, ROUTE_COLUMNS, "fare_amount", [50]
    ).selectExpr(*ROUTE_COLUMNS, "p50 AS median_fare", "trips AS route_trips")
    median_lookup = materialize_lookup(
        medians.filter(col("route_trips") >= min_route_trips)
    )
    joined = route_trips.join(median_lookup, list(ROUTE_COLUMNS))
    return joined.filter(col("fare_amount") > factor * col("median_fare")).select(
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        "median_fare",
        "route_trips",
    )
