"""Tests that sketch, sample and bootstrap estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from faremill.columns import TRIP_METRICS
from faremill.operators import estimates
from faremill.plans import summaries
from tests.compare import assert_same_rows
from tests.made_up import POST_FEE_PICKUP, NAN, make_trip


def assert_quantiles_within_rank_error(silver) -> None:
    groups = defaultdict(list)
    for row in silver.collect():
        for metric in TRIP_METRICS:
            groups[row.pickup_location_id, row.congestion_era, metric].append(
                row[metric]
            )
    quantile_rows = estimates.approximate_quantiles(silver).collect()
    assert {row[:3]: row.trips for row in quantile_rows} == {
        key: len(v) for key, v in groups.items()
    }
    for row in quantile_rows:
        values = np.sort(np.array(groups[row[:3]], float))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            lower_rank, upper_rank = (
                np.searchsorted(values, estimate, side) for side in ("left", "right")
            )
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * row.trips + 1
            assert upper_rank >= (quantile - 0.005) * row.trips - 1


def test_quantiles_within_rank_error_on_medium_dataset(medium_silver):
    assert_quantiles_within_rank_error(medium_silver.repartition(16))


def test_quantiles_rank_nan_above_infinity(silver_of):
    fares = [5.0] * 60 + [math.inf] * 35 + [NAN] * 5
    records = [make_trip(fare_amount=fare) for fare in fares] + [
        make_trip(route=(None, 1), fare_amount=NAN)
    ]
    assert_quantiles_within_rank_error(silver_of(records))


@pytest.mark.parametrize("trips", ["medium_silver", "awkward_silver"])
def test_distinct_routes_from_stored_sketches(empty_lake, request, trips):
    silver = request.getfixturevalue(trips)
    routes_by_day = defaultdict(list)
    columns = ("pickup_datetime", "pickup_location_id", "dropoff_location_id")
    for pickup, *route in silver.select(*columns).dropna().collect():
        routes_by_day[pickup.date()].append(tuple(route))

    def get_expected_distinct_count(end_date: date, days: int):
        exact_count = len(
            {
                r
                for offset in range(days)
                for r in routes_by_day.get(end_date - timedelta(offset), [])
            }
        )
        return pytest.approx(exact_count, rel=0.03, abs=1)

    sketches = summaries.write_route_sketches(empty_lake, silver)
    assert {
        row[0]: row[1:]
        for row in estimates.estimate_rolling_distinct_routes(sketches).collect()
    } == {
        day: (
            len(routes),
            get_expected_distinct_count(day, 1),
            get_expected_distinct_count(day, 28),
        )
        for day, routes in routes_by_day.items()
    }
    quarter_estimate = estimates.estimate_distinct_routes(
        sketches, date(2025, 1, 1), date(2025, 3, 31)
    )
    assert quarter_estimate.first().routes == get_expected_distinct_count(
        date(2025, 3, 31), 90
    )


def test_stratified_sample_has_exact_size_and_is_subset_of_population(
    empty_lake, awkward_silver
):
    preview = summaries.write_stratified_sample(
        empty_lake, awkward_silver, per_stratum=40
    ).collect()
    population = awkward_silver.collect()
    stratum_sizes = Counter(
        (row.pickup_borough, row.congestion_era) for row in population
    )
    assert {row[:2]: row[2:4] for row in preview} == {
        k: (n, min(n, 40)) for k, n in stratum_sizes.items()
    }
    sample = empty_lake.table(summaries.SAMPLE_TABLE).read().collect()
    assert not Counter(map(repr, sample)) - Counter(map(repr, population))


def test_duplicate_trips_are_sampled_without_bias(empty_lake, silver_of):
    copy_index = explode(expr("sequence(1, IF(fare_amount = 10, 20000, 10000))"))
    silver = silver_of(
        [make_trip(fare_amount=10.0), make_trip(fare_amount=40.0)]
    ).withColumn("n", copy_index)
    (row,) = summaries.write_stratified_sample(empty_lake, silver.drop("n")).collect()
    assert row.sampled == 2000
    assert row.est_avg_fare == pytest.approx(20, abs=4 * math.sqrt(200 / 2000))


@pytest.mark.parametrize("trips", ["medium_silver", "awkward_silver"])
def test_bootstrap_matches_row_level_resampling(request, trips):
    silver = request.getfixturevalue(trips)
    trips_by_era = (
        silver.where("pickup_borough = 'Manhattan'")
        .toPandas()
        .groupby("congestion_era")
    )
    rows = estimates.bootstrap_interval(silver).collect()
    assert {row.metric for row in rows} == set(TRIP_METRICS)
    for row in rows:
        means = trips_by_era[row.metric].mean()
        std_error = math.sqrt(
            (trips_by_era[row.metric].var(ddof=0) / trips_by_era.size()).sum()
        )
        assert (row.mean_before, row.mean_after) == pytest.approx(
            (means["before"], means["after"])
        )
        assert row.std_error == pytest.approx(std_error, rel=0.1)

        rng = np.random.default_rng(0)
        resampled_means = {
            era: np.array(
                [rng.choice(values.to_numpy(), len(values)).mean() for _ in range(4000)]
            )
            for era, values in trips_by_era[row.metric]
        }
        mean_diffs = resampled_means["after"] - resampled_means["before"]
        tail_probabilities = (
            (mean_diffs < row.ci_low).mean(),
            (mean_diffs > row.ci_high).mean(),
        )
        assert tail_probabilities == pytest.approx((0.025, 0.025), abs=0.02)


def test_bootstrap_is_independent_of_partitioning(awkward_silver, configure):
    single_task_rows = estimates.bootstrap_interval(awkward_silver).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        estimates.bootstrap_interval(awkward_silver.repartition(5)), single_task_rows
    )


def test_bootstrap_handles_single_trip_and_missing_eras(silver_of):
    assert estimates.bootstrap_interval(silver_of([make_trip()])).isEmpty()
    assert_same_rows(
        estimates.bootstrap_interval(
            silver_of([make_trip(), make_trip(POST_FEE_PICKUP, 10, fare_amount=NAN)])
        ),
        [
            ("fare_amount", 15.0, NAN, NAN, NAN, NAN),
            ("trip_distance", 2.0, 2.0, 0.0, 0.0, 0.0),
            ("trip_duration_min", 15.0, 10.0, 0.0, -5.0, -5.0),
        ],
    )
