"""Approximate statistics with quantified error: sketches, sampling and bootstrapping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    rand,
    row_number,
    shiftrightunsigned,
    to_date,
    xxhash64,
)

from faremill.columns import ERA, ROUTE_COLUMNS, TRIP_METRICS
from faremill.operators.distributions import PERCENTILES, unpivot_metrics
from faremill.operators.impact import aggregate_per_era
from faremill.operators.joins import materialize_lookup, join_by_era, join_null_safe
from faremill.operators.reports import in_fee_borough
from faremill.settings import DEFAULTS, Settings
from faremill.sources.scratch import materialize, materialize_with_metric

HAS_ROUTE = "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
STRATUM_COLUMNS = ("pickup_borough", ERA)
# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def approximate_quantiles(trips: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate each metric's median and tail percentiles per pickup location and era in one pass.

    Each estimate's rank is within ``rank_error`` of the target rank, as a fraction of group size.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    accuracy = round(2 / rank_error)

    # The sketch cannot order NaN, so substitute infinity and use the non-NaN count to restore it.
    def summarize_metric(metric: str) -> Column:
        value = f"double({metric})"
        return expr(
            f"""named_struct(
                'metric', '{metric}',
                'numbers', count_if(NOT isnan({value})),
                'largest', max(nanvl({value}, NULL)),
                'estimates',
                percentile_approx(nanvl({value}, double('inf')), array({probabilities}), {accuracy}))"""
        )

    keys = ["pickup_location_id", ERA]
    summaries = trips.groupBy(keys).agg(
        F.count("*").alias("trips"),
        array(*map(summarize_metric, TRIP_METRICS)).alias("summaries"),
    )
    quantile_exprs = (
        f"""IF(numbers * 100 >= trips * {percentile}, least(estimates[{index}], largest),
               double('nan')) AS p{percentile}"""
        for index, percentile in enumerate(PERCENTILES)
    )
    per_metric = summaries.select(*keys, "trips", inline("summaries"))
    return per_metric.selectExpr(*keys, "metric", "trips", *quantile_exprs)


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes per pickup date."""
    by_date = trips.filter(HAS_ROUTE).groupBy(
        to_date("pickup_datetime").alias("pickup_date")
    )
    return by_date.agg(
        F.count("*").alias("trips"),
        hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), SKETCH_PRECISION).alias("routes"),
    )


def estimate_distinct_routes(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``routes`` in the inclusive date range."""
    in_range = sketches.filter(col("pickup_date").between(start_date, end_date))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("routes")).alias("routes"))


def estimate_rolling_distinct_routes(
    sketches: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate distinct routes for each day and for the ``window_days`` ending on that day."""
    exploded = sketches.selectExpr(
        "trips",
        "routes",
        "pickup_date AS driven_on",
        f"explode(sequence(pickup_date, pickup_date + {window_days - 1})) AS pickup_date",
    )
    same_day_filter = "FILTER (WHERE driven_on = pickup_date)"
    estimates = exploded.groupBy("pickup_date").agg(
        expr(f"max(trips) {same_day_filter} AS trips"),
        expr(f"max(hll_sketch_estimate(routes)) {same_day_filter} AS routes_day"),
        expr(f"hll_sketch_estimate(hll_union_agg(routes)) AS routes_{window_days}d"),
    )
    return estimates.filter("trips IS NOT NULL")


def find_frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes that account for at least ``min_share`` of their era's trips.

    Counts are exact. Partial aggregation reduces the shuffle as much as a frequent-items sketch
    would, and unlike one sketch per era, the final merge is spread across many tasks.
    """
    counts = (
        trips.filter(HAS_ROUTE)
        .groupBy(ERA, *ROUTE_COLUMNS)
        .agg(F.count("*").alias("est_trips"))
    )
    routes = materialize(counts)
    era_totals = routes.groupBy(ERA).agg(F.sum("est_trips").alias("era_trips"))
    with_totals = join_by_era(routes, era_totals)
    return with_totals.filter(col("est_trips") >= min_share * col("era_trips"))


def stratum_sizes(silver: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup borough and era, materialized as a lookup table."""
    return materialize_lookup(
        silver.groupBy(*STRATUM_COLUMNS).agg(F.count("*").alias("trips"))
    )


def stratified_sample(
    silver: DataFrame, sizes: DataFrame, per_stratum: int = 2000, seed: int = 0
) -> DataFrame:
    """Sample exactly ``per_stratum`` trips per borough and era, or all trips if there are fewer.

    Each trip gets a random key, and the lowest keys are selected. Keys above a threshold are
    filtered out during the scan, so each stratum shuffles about the same small number of rows
    regardless of size. In the unlikely case that too few remain, sampling retries with a wider margin.
    """
    expected_count = sizes.agg(F.sum(least("trips", lit(per_stratum)))).first()[0] or 0
    keyed_trips = join_null_safe(
        silver.withColumn("_draw", rand(seed)), sizes, STRATUM_COLUMNS
    )
    rank = row_number().over(Window.partitionBy(*STRATUM_COLUMNS).orderBy("_draw"))
    for margin in (1.25, 4.0):
        candidates = keyed_trips.filter(
            col("_draw") * col("trips") < margin * (per_stratum + 50)
        )
        selected = candidates.withColumn("_place", rank).filter(
            col("_place") <= per_stratum
        )
        sample, count = materialize_with_metric(
            selected.select(silver.columns), F.count("*")
        )
        if count == expected_count:
            return sample
    raise ValueError("the stratum sizes do not describe these trips")


def summarize_sample(sample: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each stratum's population size, sample size, and sample mean fare and distance."""
    means = sample.groupBy(*STRATUM_COLUMNS).agg(
        F.count("*").alias("sampled"),
        avg("fare_amount").alias("est_avg_fare"),
        avg("trip_distance").alias("est_avg_distance"),
    )
    joined = join_null_safe(means, sizes, STRATUM_COLUMNS)
    return joined.select(
        *STRATUM_COLUMNS, "trips", "sampled", "est_avg_fare", "est_avg_distance"
    )


def bootstrap_interval(
    silver: DataFrame,
    settings: Settings = DEFAULTS,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the standard error and 95% CI of the headline change in each metric's mean.

    Uses the Poisson bootstrap: each trip has a Poisson(1) weight in each resample. A group of n
    trips with the same value therefore has a combined Poisson(n) weight, which needs only one draw.
    """
    values = unpivot_metrics(silver.filter(in_fee_borough(settings)), [ERA])
    counts = values.groupBy("metric", ERA, "value").agg(F.count("*").alias("trips"))
    partial_sums = _compute_bootstrap_sums(counts, num_resamples, seed).selectExpr(
        "metric", ERA, "posexplode(arrays_zip(trips, total)) AS (resample, sums)"
    )
    era_totals = partial_sums.groupBy("metric", "resample").agg(
        *aggregate_per_era("trips", "sum(sums.trips)"),
        *aggregate_per_era("total", "sum(sums.total)"),
    )
    means = era_totals.filter("trips_before > 0 AND trips_after > 0").selectExpr(
        "metric",
        "resample",
        "total_before / trips_before AS before",
        "total_after / trips_after AS after",
    )
    mean_diff = "IF(resample > 0, after - before, NULL)"
    return means.groupBy("metric").agg(
        expr("min_by(before, resample) AS mean_before"),
        expr("min_by(after, resample) AS mean_after"),
        expr(f"stddev({mean_diff}) AS std_error"),
        expr(f"percentile({mean_diff}, 0.025) AS ci_low"),
        expr(f"percentile({mean_diff}, 0.975) AS ci_high"),
    )


def _compute_bootstrap_sums(
    counts: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute count and sum arrays per partition, metric and era. Index 0 is the observed data."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((2, num_resamples + 1)))
        for value_group in (row for batch in batches for row in batch.to_pylist()):
            rng = np.random.default_rng(value_group["seed"])
            weights = np.append(
                value_group["trips"], rng.poisson(value_group["trips"], num_resamples)
            )
            trips, total = sums[value_group["metric"], value_group[ERA]]
            trips += weights
            total += weights * value_group["value"]
        for (metric, era), (trips, total) in sums.items():
            row = {"metric": metric, ERA: era, "trips": trips, "total": total}
            yield pa.RecordBatch.from_pylist([row])

    # Seed by value so that resampling is deterministic across partitionings and task retries.
    row_seed = shiftrightunsigned(xxhash64(lit(seed), "metric", ERA, "value"), 1)
    schema = f"metric string, {ERA} string, trips array<double>, total array<double>"
    return counts.withColumn("seed", row_seed).mapInArrow(resample_partition, schema)
