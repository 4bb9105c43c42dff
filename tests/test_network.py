"""Test graph algorithms against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise, product
from statistics import median_low

import numpy as np
import pytest

from faremill.operators import network
from faremill.sources import scratch
from tests.compare import assert_same_rows
from tests.made_up import POST_FEE_PICKUP, make_trip

# Covers a dangling node, a node with only a self-loop, a two-node cycle and null locations.
EDGE_CASE_ROUTES = [
    (1, 2),
    (1, 2),
    (1, 3),
    (3, 3),
    (4, 5),
    (5, 4),
    (-7, 2**40),
    (None, 1),
    (6, None),
]


def group_trips_by_era(silver) -> dict[str, list[tuple]]:
    trips_by_era = defaultdict(list)
    columns = (
        "congestion_era",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_duration_min",
    )
    for era, *edge in silver.select(*columns).dropna().collect():
        trips_by_era[era].append(tuple(edge))
    return trips_by_era


def compute_reference_page_rank(silver) -> list[tuple]:
    rows = []
    for era, trips in group_trips_by_era(silver).items():
        ids = sorted({node for src, dst, _ in trips for node in (src, dst)})
        flows = np.zeros((len(ids), len(ids)))
        for (src, dst), count in Counter(edge[:2] for edge in trips).items():
            flows[ids.index(src), ids.index(dst)] = count
        outflow = flows.sum(axis=1, keepdims=True)
        transition = np.where(
            outflow > 0,
            0.85 * flows / np.maximum(outflow, 1) + 0.15 / len(ids),
            1 / len(ids),
        )
        scores = np.linalg.matrix_power(transition, 512)[0]
        rows += zip(
            [era] * len(ids),
            ids,
            map(int, outflow[:, 0]),
            map(int, flows.sum(axis=0)),
            scores,
        )
    return rows


def compute_reference_shortest_paths(silver) -> list[tuple]:
    rows = []
    for era, trips in group_trips_by_era(silver).items():
        durations = defaultdict(list)
        for src, dst, minutes in trips:
            if src != dst:
                durations[src, dst].append(minutes)
        edge_weights = {edge: median_low(values) for edge, values in durations.items()}
        shortest = {edge: (minutes, 1) for edge, minutes in edge_weights.items()}
        for via, src, dst in product(
            {node for edge in edge_weights for node in edge}, repeat=3
        ):
            if src != dst and (src, via) in shortest and (via, dst) in shortest:
                cost = tuple(
                    map(sum, zip(shortest[src, via], shortest[via, dst], strict=True))
                )
                shortest[src, dst] = min(shortest.get((src, dst), cost), cost)
        rows += [
            (era, *pair, *cost, edge_weights.get(pair))
            for pair, cost in shortest.items()
        ]
    return rows


def test_flow_rank_matches_reference_page_rank(medium_silver):
    assert_same_rows(
        network.flow_rank(medium_silver), compute_reference_page_rank(medium_silver)
    )


def test_flow_rank_handles_dangling_nodes_and_cycles(silver_of):
    silver = silver_of(
        [make_trip(route=route) for route in EDGE_CASE_ROUTES]
        + [make_trip(POST_FEE_PICKUP, route=(9, 9))]
    )
    assert_same_rows(network.flow_rank(silver), compute_reference_page_rank(silver))


def test_flow_rank_handles_edge_case_trips(awkward_silver, as_if_huge):
    assert_same_rows(
        network.flow_rank(awkward_silver), compute_reference_page_rank(awkward_silver)
    )


@pytest.mark.parametrize(
    "job", [network.flow_rank, network.travel_times, network.catchments]
)
def test_checkpoints_from_earlier_iterations_are_deleted(
    silver_of, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    assert job(
        silver_of([make_trip(route=edge) for edge in pairwise(range(6))])
    ).collect()
    assert len(list(tmp_path.iterdir())) <= 2


def test_travel_times_handle_edge_case_trips(awkward_silver, as_if_huge):
    assert_same_rows(
        network.travel_times(awkward_silver),
        compute_reference_shortest_paths(awkward_silver),
    )


def test_travel_times_on_long_path_with_shortcuts(silver_of):
    path_trips = [
        make_trip(minutes=2, route=edge) for edge in pairwise(range(100, 137))
    ]
    # One direct edge ties with its multi-hop path, one is slower and one is faster.
    shortcuts = [((100, 104), 8), ((101, 130), 500), ((120, 125), 3), ((136, 100), 1)]
    edge_case_trips = [
        make_trip(POST_FEE_PICKUP, route=route) for route in EDGE_CASE_ROUTES
    ]
    silver = silver_of(
        path_trips
        + [make_trip(minutes=m, route=edge) for edge, m in shortcuts]
        + edge_case_trips
    )
    assert_same_rows(
        network.travel_times(silver), compute_reference_shortest_paths(silver)
    )


def test_catchments_span_long_paths_and_large_cycles(silver_of):
    path_edges = list(pairwise([*range(150, 100, -1), 500]))
    cycle_edges = list(pairwise([*range(200, 270), 200]))
    tied_edges = [(3, 210), (3, 400), (7, 7)]
    catchments = network.catchments(
        silver_of(
            [make_trip(route=edge) for edge in path_edges + cycle_edges + tied_edges]
        )
    )
    sizes = catchments.groupBy("catchment_id", "catchment_size").count()
    assert_same_rows(sizes, [(101, 51, 51), (3, 71, 71), (400, 1, 1)])
