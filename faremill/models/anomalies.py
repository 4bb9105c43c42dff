"""Anomaly scores for trips whose values are individually valid but implausible together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    transform,
    when,
)

from faremill.columns import ROUTE_COLUMNS
from faremill.operators.joins import materialize_lookup
from faremill.operators.ranks import exact_percentiles
from faremill.sources.scratch import materialize

# Peer group type -> grouping key. Distance bins are a sixth of a log unit wide.
PEER_GROUP_KEYS = {
    "route": """IF(pickup_location_id IS NULL OR dropoff_location_id IS NULL, NULL,
                   xxhash64(pickup_location_id, dropoff_location_id))""",
    "boroughs": """IF(pickup_borough IS NULL OR dropoff_borough IS NULL, NULL,
                      xxhash64(pickup_borough, dropoff_borough))""",
    "distance": "floor(6 * ln(trip_distance))",
    "meter": "floor(6 * ln(trip_distance)) * 100 + floor(2 * ln(trip_duration_min))",
    "payment": "coalesce(payment_type, -1)",
}


@dataclass(frozen=True)
class Signal:
    """A metric expected to be similar within a peer group, with a lower bound on its spread.

    For small peer groups, its deviation is blended with that of the ``coarser`` signal, which must
    be listed before it.
    """

    value: str
    peers: str
    min_spread: float
    coarser: str | None = None


_ITEMISED_CHARGES = (
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
SIGNALS = {
    "borough_distance": Signal("ln(trip_distance)", "boroughs", 0.2),
    "route_distance": Signal("ln(trip_distance)", "route", 0.2, "borough_distance"),
    "pace": Signal("ln(trip_duration_min + 1)", "distance", 0.25),
    "distance_fare": Signal("ln(fare_amount)", "distance", 0.15),
    "meter_fare": Signal("ln(fare_amount)", "meter", 0.15, "distance_fare"),
    "route_fare": Signal("ln(fare_amount)", "route", 0.15, "meter_fare"),
    "duration_distance": Signal(
        "ln(trip_distance) - ln(trip_duration_min)", "payment", 0.4
    ),
    "tip": Signal("tip_amount / greatest(fare_amount, 10)", "payment", 0.15),
    "total": Signal(
        f"total_amount - fare_amount - {' - '.join(_ITEMISED_CHARGES)}", "payment", 1.0
    ),
}
# Reason -> score expression over the signals' deviations. Flat fares are unusual for their distance
# and detours for their route, so the fare score is the smaller of the two deviations.
REASONS = {
    "distance": "{route_distance}",
    "speed": "greatest({pace}, {duration_distance})",
    "fare": "least({route_fare}, {meter_fare})",
    "tip": "IF(tip_amount < 0, double('inf'), {tip})",
    "total": "{total}",
}
OUTPUT_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    *ROUTE_COLUMNS,
    "pickup_zone",
    "dropoff_zone",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
# Peer count (excluding the trip itself) at which a group and its coarser signal have equal weight.
PRIOR_PEERS = 2
IMPOSSIBLE_SCORE = 1000.0
BINS_PER_SPREAD = 10
# The 34th and 66th percentiles of a normal distribution lie this many standard deviations apart.
# Unlike quartiles, they are robust to one outlier among three trips.
CENTRAL_QUANTILE_SPAN = 0.825


def score_anomalies(silver: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return every trip with its ``anomaly_score``, ``main_reason`` and ``is_anomaly`` flag.

    The score is the trip's largest absolute robust z-score relative to its peer group medians, and
    is uncapped. Using percentiles keeps the anomalies themselves from distorting the baselines.
    Each peer group is weighted by its size, so a rare route is blended with its borough pair.
    A negative tip or non-finite amount gets :data:`IMPOSSIBLE_SCORE` regardless of peers.
    """
    features = silver.selectExpr(
        "*",
        *(
            f"{key} AS {group_type}_peers"
            for group_type, key in PEER_GROUP_KEYS.items()
        ),
        *(f"{signal.value} AS {name}" for name, signal in SIGNALS.items()),
    )
    stats = _compute_peer_percentiles(features)
    for group_type in PEER_GROUP_KEYS:
        features = features.join(
            _get_peer_baselines(group_type, stats), f"{group_type}_peers", "left"
        )

    deviations = {name: _deviation_sql(name) for name in SIGNALS}
    # The lambda keeps this step out of the joins' whole-stage codegen. Combined, they would generate
    # a method too large for the JVM to JIT-compile, which runs several times slower.
    scores = transform(
        array(*(expr(template.format(**deviations)) for template in REASONS.values())),
        lambda score: when(score < float("inf"), score).otherwise(IMPOSSIBLE_SCORE),
    )
    scored = features.select(*OUTPUT_COLUMNS, scores.alias("scores"))
    max_score = array_max("scores")
    reason = lit(list(REASONS))[array_position("scores", max_score) - 1]
    return scored.select(
        *OUTPUT_COLUMNS,
        max_score.alias("anomaly_score"),
        when(max_score > 0, reason).alias("main_reason"),
        (max_score >= threshold).alias("is_anomaly"),
    )


def _compute_peer_percentiles(features: DataFrame) -> DataFrame:
    """Compute p34, p50 and p66 of each finely binned signal per peer group, in bin units."""
    observations = ", ".join(
        f"""named_struct('signal', {index}, 'peers', {signal.peers}_peers,
                         'steps', rint({name} * {BINS_PER_SPREAD / signal.min_spread}D))"""
        for index, (name, signal) in enumerate(SIGNALS.items())
    )
    unpivoted = features.selectExpr(f"inline(array({observations}))")
    finite = unpivoted.filter("peers IS NOT NULL AND abs(steps) < double('inf')")
    return materialize(
        exact_percentiles(finite, ["signal", "peers"], "steps", [34, 50, 66])
    )


def _get_peer_baselines(group_type: str, stats: DataFrame) -> DataFrame:
    """Return one row per peer group of this type, with each signal's median, spread and weight."""
    signal_names = {
        index: name
        for index, name in enumerate(SIGNALS)
        if SIGNALS[name].peers == group_type
    }
    agg_exprs = []
    for index, name in signal_names.items():
        signal_filter = f"FILTER (WHERE signal = {index})"
        filter_and_scale = (
            f"{signal_filter} * {SIGNALS[name].min_spread / BINS_PER_SPREAD}D"
        )
        spread = f"greatest((p66 - p34) / {CENTRAL_QUANTILE_SPAN}D, {BINS_PER_SPREAD})"
        agg_exprs.append(expr(f"max(p50) {filter_and_scale} AS {name}_centre"))
        agg_exprs.append(expr(f"max({spread}) {filter_and_scale} AS {name}_spread"))
        weight = f"(trips - 1) / (trips - 1 + {PRIOR_PEERS})"
        agg_exprs.append(expr(f"max({weight}) {signal_filter} AS {name}_trust"))
    groups = stats.filter(col("signal").isin(*signal_names)).groupBy(
        col("peers").alias(f"{group_type}_peers")
    )
    return materialize_lookup(groups.agg(*agg_exprs))


def _deviation_sql(name: str) -> str:
    """Build SQL for a signal's deviation: 0 with no value or no peers; NaN and infinity propagate."""
    coarser = SIGNALS[name].coarser
    peer_term = (
        f"coalesce({name}_trust * abs({name} - {name}_centre) / {name}_spread, 0)"
    )
    coarser_term = (
        f"(1 - coalesce({name}_trust, 0)) * {_deviation_sql(coarser)}"
        if coarser
        else "0"
    )
    return (
        f"IF(abs({name}) >= double('inf'), abs({name}), {peer_term} + {coarser_term})"
    )
