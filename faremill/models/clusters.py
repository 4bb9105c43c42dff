"""Clustering of pickup locations by hourly demand profile.

MLlib's k-means ignores weights during initialization, so it wastes centroids on low-volume
locations with noisy profiles. Here each new centroid is the location with the largest weighted
squared distance to its nearest centroid, and each Lloyd iteration is one aggregation that returns
``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from faremill.functions.numbers import doubles
from faremill.sources.scratch import materialize

HOUR_COLUMNS = [f"hour_{hour}" for hour in range(24)]
MAX_ITERATIONS = 1000

Profile = Sequence[float]


def demand_clusters(trips: DataFrame, k: int = 4) -> DataFrame:
    """Cluster pickup locations by their 24 hourly trip shares, using trip-weighted k-means.

    A cluster's id is its smallest location id. ``centre_distance`` is the Euclidean distance from
    the location's profile to the cluster's pooled profile. There are fewer than ``k`` clusters only
    if there are fewer distinct profiles. The result is deterministic regardless of partitioning.
    """
    locations = materialize(_build_hourly_profiles(trips))
    clusters = _fit_kmeans(locations, k)
    cluster_id = lit(list(clusters)).cast("array<bigint>")[col("nearest")]
    return _with_nearest_centroid(locations, list(clusters.values())).select(
        "pickup_location_id", "trips", cluster_id.alias("cluster_id"), "centre_distance"
    )


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter("pickup_location_id IS NOT NULL")
    hourly = valid_trips.groupBy("pickup_location_id", "pickup_hour").count()
    hour_aggs = (
        expr(f"sum(IF(pickup_hour = {hour}, count, 0)) AS {name}")
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    counts = hourly.groupBy("pickup_location_id").agg(
        F.sum("count").alias("trips"), *hour_aggs
    )
    return counts.selectExpr(
        "*", f"array({', '.join(f'{n} / trips' for n in HOUR_COLUMNS)}) AS profile"
    )


def _fit_kmeans(locations: DataFrame, k: int) -> dict[int, Profile]:
    """Run k-means to convergence and return a mapping from cluster id to centroid."""
    centroid_expr = expr(
        f"array({', '.join(f'sum({name}) / sum(trips)' for name in HOUR_COLUMNS)})"
    )
    centroids: list[Profile] = []
    for _ in range(MAX_ITERATIONS):
        # Initialize the centroids, and reseed any cluster that has become empty.
        while len(centroids) < k and (
            profile := _find_farthest_profile(locations, centroids)
        ):
            centroids.append(profile)
        by_cluster = _with_nearest_centroid(locations, centroids).groupBy("nearest")
        rows = sorted(
            by_cluster.agg(F.min("pickup_location_id"), centroid_expr).collect()
        )
        clusters = {cluster_id: centroid for _, cluster_id, centroid in rows}
        if list(clusters.values()) == centroids:
            return clusters
        centroids = list(clusters.values())
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} steps")


def _find_farthest_profile(
    locations: DataFrame, centroids: Sequence[Profile]
) -> Profile | None:
    candidates = _with_nearest_centroid(locations, centroids).filter(
        "centre_distance IS DISTINCT FROM 0"
    )
    cost = expr("trips * coalesce(centre_distance * centre_distance, 1)")
    farthest = (
        candidates.orderBy(cost.desc(), "pickup_location_id").select("profile").first()
    )
    return farthest and farthest.profile


def _with_nearest_centroid(
    locations: DataFrame, centroids: Sequence[Profile]
) -> DataFrame:
    """Add the ``nearest`` centroid index and ``centre_distance``; both are null without centroids."""
    distances = f"""transform(
        CAST(array({", ".join(map(doubles, centroids))}) AS array<array<double>>),
        centre -> sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)),
                                 0D, (total, square) -> total + square)))"""
    return locations.selectExpr("*", f"{distances} AS distances").selectExpr(
        "*",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
        "array_min(distances) AS centre_distance",
    )
