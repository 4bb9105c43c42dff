"""Graph algorithms over locations connected by trips, with one graph per era.

Trips are aggregated into edges in one pass. Location ids come from the trips rather than the zone
lookup, so the node count is unbounded. Each algorithm therefore runs as iterative joins and
aggregations, materializing each pass and deleting the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, lit, struct

from faremill.columns import ERA, ERAS
from faremill.operators.joins import broadcast_if_small
from faremill.operators.ranks import exact_percentiles
from faremill.sources.scratch import Workspace

EDGE_KEYS = [ERA, "from_id", "to_id"]
LOCATION_KEYS = [ERA, "location_id"]

ITERATIONS_PER_PASS = 10
HOPS_PER_PASS = 4
# Path cost is minutes * LEG_LIMIT + legs, so one min() picks the fastest path, then the fewest legs.
LEG_LIMIT = 2**24


def _select_edges(trips: DataFrame, *extra_cols: str) -> DataFrame:
    edges = trips.selectExpr(
        ERA,
        "pickup_location_id AS from_id",
        "dropoff_location_id AS to_id",
        *extra_cols,
    )
    return edges.filter("from_id IS NOT NULL AND to_id IS NOT NULL")


def _aggregate_location_flows(flows: DataFrame) -> DataFrame:
    endpoints = flows.selectExpr(
        ERA, "count", "posexplode(array(from_id, to_id)) AS (end, location_id)"
    )
    return endpoints.groupBy(LOCATION_KEYS).agg(
        expr("sum(IF(end = 0, count, 0)) AS trips_out"),
        expr("sum(IF(end = 1, count, 0)) AS trips_in"),
    )


def _aggregate_per_era(agg_func: str, value_expr: str) -> Column:
    """Apply a SQL aggregate function to each era's values, returning a struct with one field per era."""
    return struct(
        *(expr(f"{agg_func}(IF({ERA} = '{era}', {value_expr}, NULL))") for era in ERAS)
    )


def _get_era_value(era_values: Row) -> Column:
    """Look up the value for each row's era in a result of :func:`_aggregate_per_era`."""
    return create_map(*(lit(item) for pair in zip(ERAS, era_values) for item in pair))[
        col(ERA)
    ]


def flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each location's PageRank, with edges weighted by trip count.

    Uses power iteration. Each iteration joins a location's mass to its outgoing edges and sums the
    contributions per destination. Results are materialized once per pass of several iterations,
    until a pass changes at most ``tolerance`` of the total mass.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    stats_expr = struct(
        _aggregate_per_era("avg", f"mass * IF(trips_out > 0, 1 - {damping}D, 1)").alias(
            "jumping"
        ),
        _aggregate_per_era("sum", "mass").alias("mass"),
        expr("coalesce(sum(abs(mass - earlier)) / sum(mass), 0)").alias("moved"),
    )
    with Workspace() as workspace:
        flows = workspace.store(_select_edges(trips).groupBy(EDGE_KEYS).count())
        ranks, stats = workspace.store_measured(
            _aggregate_location_flows(flows).selectExpr(
                "*", "1D AS mass", "0D AS earlier"
            ),
            stats_expr,
        )
        transitions = broadcast_if_small(
            workspace.store(_build_transitions(flows, ranks, damping))
        )
        while stats.moved > tolerance:
            masses = ranks.select(*LOCATION_KEYS, "mass")
            updated_mass = (
                _get_era_value(stats.jumping) + expr("sum(mass * chance)")
            ).alias("mass")
            for _ in range(ITERATIONS_PER_PASS):
                contributions = masses.join(transitions, LOCATION_KEYS)
                masses = contributions.groupBy(
                    ERA, col("to_id").alias("location_id")
                ).agg(updated_mass)
            previous_ranks = ranks.drop("earlier").withColumnRenamed("mass", "earlier")
            next_ranks, stats = workspace.store_measured(
                previous_ranks.join(masses, LOCATION_KEYS), stats_expr
            )
            workspace.release(ranks)
            ranks = next_ranks
        score = (col("mass") / _get_era_value(stats.mass)).alias("score")
        return workspace.keep(ranks).select(
            *LOCATION_KEYS, "trips_out", "trips_in", score
        )


def _build_transitions(
    flows: DataFrame, locations: DataFrame, damping: float
) -> DataFrame:
    """Build damped transition probabilities; zero-weight self-loops retain nodes with no in-edges."""
    out_edges = flows.withColumnRenamed("from_id", "location_id")
    transitions = out_edges.join(
        broadcast_if_small(locations), LOCATION_KEYS
    ).selectExpr(*LOCATION_KEYS, "to_id", f"{damping}D * count / trips_out AS chance")
    return transitions.union(locations.selectExpr(*LOCATION_KEYS, "location_id", "0D"))


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by travel time between connected locations.

    Edges are weighted by median trip duration. Each pass extends only the paths improved in the
    previous pass by one edge and keeps the minimum cost per pair, until no path improves.
    """
    edges = _select_edges(trips, "trip_duration_min").filter("from_id != to_id")
    medians = exact_percentiles(
        edges, EDGE_KEYS, "trip_duration_min", [50], few_values=True
    )
    any_improved = F.max("improved")
    with Workspace() as workspace:
        direct_paths, has_improved = workspace.store_measured(
            medians.selectExpr(
                *EDGE_KEYS,
                f"p50 * {LEG_LIMIT} + 1 AS cost",
                "p50 AS direct_minutes",
                "true AS improved",
            ),
            any_improved,
        )
        legs = direct_paths.selectExpr(
            ERA, "from_id AS to_id", "to_id AS next_id", "cost AS leg_cost"
        )
        best_paths, legs = direct_paths, broadcast_if_small(legs)
        while has_improved:
            extended_paths = (
                best_paths.filter("improved")
                .join(legs, [ERA, "to_id"])
                .filter("from_id != next_id")
            )
            candidates = best_paths.withColumn("known", col("cost")).unionByName(
                extended_paths.selectExpr(
                    ERA, "from_id", "next_id AS to_id", "cost + leg_cost AS cost"
                ),
                allowMissingColumns=True,
            )
            min_cost_paths = candidates.groupBy(EDGE_KEYS).agg(
                F.min("cost").alias("cost"),
                F.min("direct_minutes").alias("direct_minutes"),
                expr("NOT min(cost) <=> min(known) AS improved"),
            )
            next_paths, has_improved = workspace.store_measured(
                min_cost_paths, any_improved
            )
            if best_paths is not direct_paths:
                workspace.release(best_paths)
            best_paths = next_paths
        return workspace.keep(best_paths).selectExpr(
            *EDGE_KEYS,
            f"cost DIV {LEG_LIMIT} AS best_minutes",
            f"int(cost % {LEG_LIMIT}) AS legs",
            "direct_minutes",
        )


def catchments(trips: DataFrame) -> DataFrame:
    """Find the connected components formed by linking each location to its top destination.

    Following these edges leads every location in a component to the same cycle, so the smallest id
    on that cycle identifies the component. Pointer jumping finds it in a logarithmic number of passes.
    """
    flows = _select_edges(trips).filter("from_id != to_id").groupBy(EDGE_KEYS).count()
    endpoints = flows.selectExpr("*", "explode(array(from_id, to_id)) AS location_id")
    top_destination = (
        "min_by(to_id, struct(-count, to_id)) FILTER (WHERE location_id = from_id)"
    )
    workspace, checkpoints = Workspace(), []
    locations, location_counts = workspace.store_measured(
        endpoints.groupBy(LOCATION_KEYS).agg(
            expr(top_destination).alias("main_destination")
        ),
        _aggregate_per_era("count", "1"),
    )

    # `ahead` is the location reached after `hops` steps; `lowest` is the minimum id along the way.
    paths = locations.selectExpr(
        *LOCATION_KEYS,
        "coalesce(main_destination, location_id) AS ahead",
        "location_id AS lowest",
    )
    hops = 1
    while hops < max(location_counts):
        next_hop_lookup = _build_next_hop_lookup(paths)
        for _ in range(HOPS_PER_PASS - 1):
            paths = paths.join(next_hop_lookup, [ERA, "ahead"]).selectExpr(
                *LOCATION_KEYS,
                "further AS ahead",
                "least(lowest, lowest_onward) AS lowest",
            )
        paths = workspace.store(paths)
        workspace.release(*checkpoints)
        checkpoints, hops = [paths], hops * HOPS_PER_PASS

    members = paths.join(_build_next_hop_lookup(paths), [ERA, "ahead"]).selectExpr(
        *LOCATION_KEYS, "lowest_onward AS loop"
    )
    components = members.groupBy(ERA, "loop").agg(
        F.min("location_id").alias("catchment_id"), count("*").alias("catchment_size")
    )
    labelled = members.join(components, [ERA, "loop"]).drop("loop")
    return locations.join(labelled, LOCATION_KEYS)


def _build_next_hop_lookup(paths: DataFrame) -> DataFrame:
    return broadcast_if_small(paths.toDF(ERA, "ahead", "further", "lowest_onward"))
