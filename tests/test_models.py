"""Test exact fits against dense least squares, and learned models on held-out or synthetic data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, to_date

from faremill.models import (
    anomalies,
    clusters,
    counterfactual,
    forecast,
    regression,
    synthetic_control,
)
from faremill.models.synthetic_control import (
    fit_synthetic_control,
    simplex_least_squares,
)
from tests.compare import assert_same_rows
from tests.made_up import POST_FEE_PICKUP, NAN, generate_random_trips, make_trip

AFTER_ERA_FILTER = "congestion_era = 'after'"


def test_fare_regression_matches_least_squares(medium_silver):
    expected = []
    for era, trips in medium_silver.toPandas().groupby("congestion_era"):
        logs = np.log(
            trips[["trip_distance", "trip_duration_min", "fare_amount"]].to_numpy(float)
        )
        design = np.column_stack([np.ones(len(logs)), logs[:, :2]])
        fares = logs[:, 2]
        coefficients, (residual,), *_ = np.linalg.lstsq(design, fares)
        expected.append(
            (era, len(trips), *coefficients, 1 - residual / fares.var() / len(fares))
        )
    assert_same_rows(regression.fit_fare_regression(medium_silver), expected)


@pytest.mark.parametrize(
    ("points", "fit"),
    [
        ([(2.1, 5, 9.0)], (None,) * 4),
        ([(2.1, 5, 9.0), (2.1, 7, 8.0), (2.1, 11, 12.0)], (None,) * 4),
        ([(0.7, 7, 9.0), (1.1, 11, 8.0), (2.3, 23, 12.0)], (None,) * 4),
        (
            [(1.0, 5, 7.3), (2.0, 7, 7.3), (9.0, 8, 7.3)],
            (math.log(7.3), 0.0, 0.0, None),
        ),
        ([(1.0, 5, 7.3), (2.0, 7, NAN), (9.0, 8, 7.3)], (NAN,) * 4),
    ],
)
def test_fare_regression_handles_degenerate_input(silver_of, points, fit):
    records = [
        make_trip(minutes=m, trip_distance=miles, fare_amount=fare)
        for miles, m, fare in points
    ]
    fitted = regression.fit_fare_regression(silver_of(records * 7))
    assert_same_rows(fitted, [("before", 7 * len(points), *fit)])


def compute_reference_fee_effect(silver) -> list[tuple]:
    trips = silver.where(
        "pickup_borough = 'Manhattan' AND dropoff_location_id IS NOT NULL"
    )
    pdf = trips.withColumns(
        {
            "route": concat_ws(" ", "pickup_location_id", "dropoff_location_id"),
            "slot": concat_ws(" ", "pickup_day_of_week", "pickup_hour"),
        }
    ).toPandas()
    fixed_effects = pd.get_dummies(pdf[["route", "slot"]]).to_numpy(float)
    design = np.column_stack([fixed_effects, pdf.congestion_era == "after"])
    is_identifiable = np.linalg.matrix_rank(design) > np.linalg.matrix_rank(
        fixed_effects
    )
    last_row = np.linalg.pinv(design, rcond=1e-10)[-1]
    factors = {
        name: math.exp(last_row @ np.log(pdf[name])) for name in regression.OUTCOMES
    }
    sizes = (len(pdf), pdf.route.nunique())
    return [
        (name, *sizes, factor if is_identifiable else None)
        for name, factor in factors.items()
    ]


def test_fee_effect_matches_dummy_variable_least_squares(awkward_silver, as_if_huge):
    assert_same_rows(
        regression.estimate_fee_effect(awkward_silver),
        compute_reference_fee_effect(awkward_silver),
    )


TUESDAY_AFTER = "2025-01-07 08:30"


@pytest.mark.parametrize(
    "records",
    [
        pytest.param([make_trip(), make_trip(minutes=9)], id="one era"),
        pytest.param(
            [make_trip(), make_trip(TUESDAY_AFTER, route=(1, 3))] * 3,
            id="routes give the era",
        ),
        pytest.param(
            [make_trip(), make_trip(POST_FEE_PICKUP), make_trip(POST_FEE_PICKUP, 7)],
            id="hours give the era",
        ),
        pytest.param(
            [make_trip(), make_trip(TUESDAY_AFTER, 12, fare_amount=NAN)], id="NaN fare"
        ),
        pytest.param(
            [make_trip(), make_trip(POST_FEE_PICKUP)] * 3000
            + [make_trip(TUESDAY_AFTER, 12)],
            id="one trip tells",
        ),
    ],
)
def test_fee_effect_handles_identifiability_edge_cases(silver_of, records):
    silver = silver_of(records)
    assert_same_rows(
        regression.estimate_fee_effect(silver),
        compute_reference_fee_effect(silver),
        tolerance=1e-7,
    )


def test_duration_model_beats_constant_pace_baseline_without_leakage(medium_silver):
    predicted = counterfactual.predict_durations_without_fee(medium_silver)
    pre_fee_df = medium_silver.where(f"NOT {AFTER_ERA_FILTER}")
    pace = pre_fee_df.selectExpr("sum(trip_duration_min) / sum(trip_distance)").first()[
        0
    ]
    rows = predicted.toPandas()
    assert len(rows) == medium_silver.where(AFTER_ERA_FILTER).count()
    baseline_mae = (rows.trip_distance * pace - rows.trip_duration_min).abs().mean()
    assert (
        rows.predicted_min - rows.trip_duration_min
    ).abs().mean() < 0.6 * baseline_mae

    masked_duration = expr(f"IF({AFTER_ERA_FILTER}, 1, trip_duration_min)")
    masked_df = medium_silver.withColumn("trip_duration_min", masked_duration)
    masked_predictions = counterfactual.predict_durations_without_fee(masked_df)
    assert_same_rows(
        masked_predictions.drop("trip_duration_min"),
        predicted.drop("trip_duration_min"),
    )


def test_duration_model_needs_only_one_pre_fee_trip(silver_of):
    post_fee_trips = [
        make_trip(POST_FEE_PICKUP, route=(None, 77), trip_distance=miles)
        for miles in (5e-324, 2.0, 99.9)
    ]

    def predict_durations(records):
        predicted = counterfactual.predict_durations_without_fee(silver_of(records))
        return [row.predicted_min for row in predicted.collect()]

    assert predict_durations(post_fee_trips) == [None] * 3
    for pre_fee_trips in (
        [make_trip()],
        [make_trip(minutes=2)],
        [make_trip(), make_trip(minutes=1440, trip_distance=1e-9)],
    ):
        assert all(
            0 < minutes < math.inf
            for minutes in predict_durations(post_fee_trips + pre_fee_trips)
        )


def test_tip_propensity_beats_borough_baseline_without_leakage(medium_silver):
    scored = counterfactual.predict_tip_propensity(medium_silver)
    pre_fee_df = medium_silver.where(
        f"NOT {AFTER_ERA_FILTER} AND payment_type = 1 AND tip_amount IS NOT NULL"
    )
    tipped_share = expr("avg(int(tip_amount > 0))")
    shares = dict(pre_fee_df.groupBy("pickup_borough").agg(tipped_share).collect())
    rows = scored.collect()
    squared_error = sum((row.tip_probability - row.tipped) ** 2 for row in rows)
    assert squared_error < 0.95 * sum(
        (shares[row.pickup_borough] - row.tipped) ** 2 for row in rows
    )

    masked_df = medium_silver.withColumn(
        "tip_amount", expr(f"tip_amount * int(NOT {AFTER_ERA_FILTER})")
    )
    masked_predictions = counterfactual.predict_tip_propensity(
        masked_df.withColumn("total_amount", lit(1.0))
    )
    assert_same_rows(
        masked_predictions.drop("tipped"), scored.drop("tipped"), tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("tips", "chance"), [([], None), ([0.0], 0), ([2.0], 1), ([0.0, 2.0], 0.5)]
)
def test_tip_propensity_handles_tiny_training_sets(silver_of, tips, chance):
    holdout_trip = make_trip(
        POST_FEE_PICKUP,
        route=(None, 77),
        vendorid=None,
        fare_amount=NAN,
        tolls_amount=None,
    )
    records = [
        holdout_trip,
        make_trip(payment_type=2),
        *(make_trip(tip_amount=tip) for tip in tips),
    ]
    (row,) = counterfactual.predict_tip_propensity(silver_of(records)).collect()
    assert row.tip_probability == pytest.approx(chance)


def assert_clusters_converged(silver, cluster_count: int) -> pd.DataFrame:
    trips = silver.select("pickup_location_id", "pickup_hour").dropna().toPandas()
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_hour)
    assignments = (
        clusters.demand_clusters(silver)
        .toPandas()
        .set_index("pickup_location_id")
        .sort_index()
    )
    assert assignments.trips.to_dict() == counts.sum(axis=1).to_dict()

    cluster_totals = counts.groupby(assignments.cluster_id).sum()
    assert len(cluster_totals) == cluster_count
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in assignments.groupby("cluster_id")
    )
    profiles, centroids = (
        table.div(table.sum(axis=1), axis=0) for table in (counts, cluster_totals)
    )
    for location, row in assignments.iterrows():
        distances = ((centroids - profiles.loc[location]) ** 2).sum(axis=1) ** 0.5
        assert row.centre_distance == pytest.approx(distances[row.cluster_id])
        assert row.centre_distance == pytest.approx(distances.min())
    return assignments


def test_demand_clusters_converge(medium_silver):
    assert_clusters_converged(medium_silver, 4)


def test_cluster_count_does_not_exceed_distinct_profiles(silver_of):
    hours = {1: [8], 2: [8, 8, 8], 3: [8, 20, 20], 4: [8, 20, 20] * 7, None: [3]}
    records = [
        make_trip(f"2024-12-10 {hour:02}", route=(location, 1))
        for location in hours
        for hour in hours[location]
    ]
    assert assert_clusters_converged(silver_of(records), 2).cluster_id.tolist() == [
        1,
        1,
        3,
        3,
    ]


def test_clustering_prefers_high_volume_profiles_over_single_trip_outliers(silver_of):
    pickup_times = [f"2024-12-10 {hour:02}" for hour in range(24)]
    high_volume_trips = [
        make_trip(time, route=(location, 1))
        for location in range(8)
        for time in pickup_times * 4 + [pickup_times[location // 2]] * 40
    ]
    outliers = [
        make_trip(pickup_times[hour], route=(100 + hour, 1)) for hour in range(10, 16)
    ]
    assignments = assert_clusters_converged(silver_of(high_volume_trips + outliers), 4)
    assert assignments.cluster_id.tolist()[:8] == [0, 0, 2, 2, 4, 4, 6, 6]


FORECAST_START = date(2025, 3, 18)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(medium_silver):
    rows = forecast.forecast_demand(medium_silver, FORECAST_START).toPandas()
    trips = (
        medium_silver.select("pickup_location_id", "pickup_datetime")
        .dropna()
        .toPandas()
    )
    start = pd.Timestamp(FORECAST_START)
    counts = trips.groupby(
        ["pickup_location_id", trips.pickup_datetime.dt.floor("h")]
    ).size()

    def get_trip_counts(hours: pd.Series) -> np.ndarray:
        return counts.reindex(
            zip(rows.pickup_location_id, hours), fill_value=0
        ).to_numpy()

    assert (
        len(rows)
        == 336 * trips[trips.pickup_datetime < start].pickup_location_id.nunique()
    )
    assert (rows.actual_trips == get_trip_counts(rows.hour_start)).all()
    week = pd.Timedelta(weeks=1)
    baseline = get_trip_counts(start - week + (rows.hour_start - start) % week)
    predictions = (rows.forecast_trips, baseline)
    errors = [
        ((prediction - rows.actual_trips) ** 2).mean() for prediction in predictions
    ]
    assert errors[0] < 0.6 * errors[1]

    history_df = medium_silver.where(to_date("pickup_datetime") < FORECAST_START)
    history_only_forecast = forecast.forecast_demand(
        history_df, FORECAST_START
    ).toPandas()
    merged = rows.merge(
        history_only_forecast,
        on=["pickup_location_id", "hour_start"],
        validate="one_to_one",
    )
    assert np.allclose(merged.forecast_trips_x, merged.forecast_trips_y)


def test_forecast_repeats_weekly_pattern_and_tolerates_outlier_dates(silver_of):
    weekly_trips = [
        make_trip(datetime(2025, 3, 12, 9) - timedelta(weeks=lag)) for lag in range(6)
    ] * 5
    outliers = [make_trip("0001-01-03 09:00", route=(2, 1))]
    forecast_df = forecast.forecast_demand(
        silver_of(weekly_trips + outliers), FORECAST_START, weeks=1
    )
    assert_same_rows(
        forecast_df.where("forecast_trips > 1e-9"),
        [(1, datetime(2025, 3, 19, 9), 0, 5.0)],
    )
    outlier_forecast_df = forecast.forecast_demand(
        silver_of(outliers), FORECAST_START, weeks=1
    )
    assert [row.forecast_trips for row in outlier_forecast_df.collect()] == [0.0] * 168


def test_forecast_counts_every_trip_in_short_or_spiky_history(silver_of):
    def forecast_weekly_total(weeks: int, trips_per_week: int) -> float:
        saturdays = [
            datetime(2025, 3, 15, 20) - timedelta(weeks=lag) for lag in range(weeks)
        ]
        records = [
            make_trip(day + timedelta(seconds=n))
            for day in saturdays
            for n in range(trips_per_week)
        ]
        background_trips = [
            make_trip(day, route=(2, 1))
            for day in pd.date_range("2025-01-01", "2025-03-17")
        ]
        forecast_df = forecast.forecast_demand(
            silver_of(records + background_trips * 5), FORECAST_START, weeks=1
        )
        return (
            forecast_df.where("pickup_location_id = 1")
            .agg(F.sum("forecast_trips"))
            .first()[0]
        )

    forecasts = [
        forecast_weekly_total(*history)
        for history in ((4, 30), (4, 31), (4, 500), (5, 500))
    ]
    assert all(lower < higher for lower, higher in pairwise(forecasts))


def test_duration_model_counts_every_duplicate_trip(silver_of):
    def predict_duration(copies: int) -> float:
        pre_fee_trips = [make_trip("2024-12-10 09:30", minutes=10)] * 20 + [
            make_trip(minutes=40)
        ] * copies
        predicted = counterfactual.predict_durations_without_fee(
            silver_of([*pre_fee_trips, make_trip(TUESDAY_AFTER)])
        )
        return predicted.first().predicted_min

    assert (
        predict_duration(30)
        < predict_duration(31)
        < predict_duration(3000)
        == pytest.approx(40, rel=0.01)
    )


def test_synthetic_control_counts_citywide_surge_without_reporting_effect(silver_of):
    records = []
    for day in pd.date_range("2024-12-01 12:00", "2025-01-31 12:00").to_pydatetime():
        demand = 200 if day.day == 20 else 2
        records += [make_trip(day)] * 3 * demand + [
            make_trip(day, route=(3, 4))
        ] * demand
    control = fit_synthetic_control(silver_of(records))
    assert_same_rows(control.donors, [("location 3", 1.0, 30 * 2 + 200, 3.0)])
    assert {row.gap_trips for row in control.daily_gaps().collect()} == {0}


def test_simplex_solver_converges_on_nearly_collinear_donors_or_raises(monkeypatch):
    rng = np.random.default_rng(1)
    donors = rng.uniform(50, 150, (90, 1)) + rng.normal(0, 0.01, (90, 22))
    target = donors.mean(axis=1) + rng.normal(0, 0.01, 90)
    weights = simplex_least_squares(donors, target)
    gradient = (donors - target[:, None]).T @ (donors @ weights - target)
    assert (weights.min(), weights.sum()) == pytest.approx((0, 1))
    assert gradient[weights > 0] == pytest.approx(gradient.min())

    monkeypatch.setattr(synthetic_control, "SOLVER_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        simplex_least_squares(donors, target)


def test_simplex_weights_recover_convex_combination_and_stay_on_simplex():
    donors = np.random.default_rng(0).uniform(50, 150, (90, 6))
    true_weights = np.array([0.5, 0.3, 0.2, 0, 0, 0])
    assert simplex_least_squares(donors, donors @ true_weights) == pytest.approx(
        true_weights, abs=1e-6
    )
    boundary_weights = simplex_least_squares(
        donors[:, [0, 1, 1]], 2 * donors[:, 0] - donors[:, 1]
    )
    assert boundary_weights == pytest.approx([1, 0, 0])


@pytest.mark.parametrize("separate_locations", [20, 1])
def test_synthetic_control_separates_injected_effect_from_seasonality(
    silver_of, separate_locations
):
    rng, records = random.Random(0), []
    for day in pd.date_range("2024-10-01 12:00", "2025-03-31 12:00").to_pydatetime():
        demand = rng.randint(1, 3) + 2 * (day.year == 2024)
        records += [make_trip(day)] * demand * (5 if day.year == 2024 else 4)
        records += [make_trip(day, route=(3, 4))] * demand
        records += [make_trip(day, route=(4, 3))] * rng.randint(1, 9)
        # The fee also affects trips into the treated borough or from a variant spelling of it.
        records += [make_trip(day, route=(3, 1)), make_trip(day, route=(6, 3))] * (
            day.year == 2024
        )
    control = fit_synthetic_control(
        silver_of(records), separate_locations=separate_locations
    )
    daily_gaps = control.daily_gaps().toPandas().sort_values("pickup_date")
    era_totals = daily_gaps.groupby("congestion_era")[
        ["actual_trips", "synthetic_trips", "gap_trips"]
    ].sum()
    ratios = (era_totals.actual_trips / era_totals.synthetic_trips).to_dict()
    assert ratios == pytest.approx({"before": 1.0, "after": 0.8}, abs=1e-4)
    assert daily_gaps.cumulative_gap.iloc[-1] == pytest.approx(
        era_totals.gap_trips["after"]
    )


def test_prior_year_is_aligned_by_weekday_through_last_day(silver_of):
    dates = [
        *pd.date_range("2023-10-01", "2024-03-31"),
        *pd.date_range("2024-10-01", "2025-03-31"),
    ]
    records = [
        make_trip(day.to_pydatetime())
        for day in dates
        for _ in range(1 + day.weekday())
    ]
    gaps = fit_synthetic_control(silver_of(records)).daily_gaps().collect()
    assert [row.gap_trips for row in gaps] == pytest.approx([0] * 182, abs=1e-9)


def make_metered_trip(miles: float, minutes: float, route=(1, 2), **overrides) -> dict:
    fare = overrides.pop("fare_amount", 3 + 2.5 * miles + 0.3 * min(minutes, 60))
    tip = overrides.pop("tip_amount", 0.2 * fare)
    amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": fare + tip + 2.5}
    return make_trip(
        minutes=minutes, route=route, trip_distance=miles, **amounts | overrides
    )


def test_injected_anomalies_are_flagged_with_correct_reason(silver_of):
    rng = random.Random(0)

    def make_normal_trips(miles: float, route, **overrides) -> list[dict]:
        distances = [miles * rng.uniform(0.8, 1.2) for _ in range(200)]
        return [
            make_metered_trip(m, m * rng.uniform(4, 7), route, **overrides)
            for m in distances
        ]

    injected = [
        ("fare", make_metered_trip(2, 11, fare_amount=113.0)),
        ("distance", make_metered_trip(30, 160, fare_amount=11.0)),
        ("speed", make_metered_trip(2, 1400, fare_amount=11.0)),
        ("tip", make_metered_trip(2, 11, tip_amount=90.0)),
        ("tip", make_metered_trip(2, 11, tip_amount=-1.0)),
        ("total", make_metered_trip(2, 11, total_amount=500.0)),
        (
            "fare",
            make_metered_trip(
                2, 11, route=(None, None), fare_amount=NAN, tip_amount=2.0
            ),
        ),
    ]
    flat_fares = make_normal_trips(9, (4, 1), fare_amount=140.0)[:30]
    normal_trips = [
        *make_normal_trips(2, (1, 2)),
        *make_normal_trips(9, (3, 1)),
        *flat_fares,
        make_metered_trip(50, 250, (77, None)),
    ]
    tagged_anomalies = [
        record | {"vendorid": 100 + index} for index, (_, record) in enumerate(injected)
    ]
    scored = anomalies.score_anomalies(
        silver_of(normal_trips + tagged_anomalies)
    ).collect()
    assert len(scored) == len(normal_trips + tagged_anomalies)
    assert {
        row.vendor_id - 100: row.main_reason for row in scored if row.is_anomaly
    } == {index: reason for index, (reason, _) in enumerate(injected)}


def test_distance_outliers_are_flagged_on_low_volume_routes(silver_of):
    rng = random.Random(1)
    normal_trips = [
        make_metered_trip(miles, miles * 5)
        for miles in (rng.uniform(1.6, 2.4) for _ in range(100))
    ]
    rare_route_trips = [
        make_metered_trip(miles, miles * 5, (3, 4)) for miles in (2.0, 2.2, 30.0)
    ]
    unique_route_trips = [
        make_metered_trip(2.1, 11, (2, 5)),
        make_metered_trip(31.0, 155, (5, 2)),
    ]
    flagged = anomalies.score_anomalies(
        silver_of(normal_trips + rare_route_trips + unique_route_trips)
    ).where("is_anomaly")
    expected = [(30.0, "distance"), (31.0, "distance")]
    assert_same_rows(flagged.select("trip_distance", "main_reason"), expected)


def test_anomaly_scores_scale_with_extreme_deviations(silver_of):
    records = [make_metered_trip(2, 11)] * 20 + [
        make_metered_trip(2, 11, total_amount=total) for total in (1e4, 1e5)
    ]
    scored = (
        anomalies.score_anomalies(silver_of(records)).orderBy("total_amount").tail(2)
    )
    assert scored[1].anomaly_score == pytest.approx(
        10 * scored[0].anomaly_score, rel=0.01
    )


def test_every_trip_gets_a_finite_score(silver_of, as_if_huge):
    silver = silver_of(
        generate_random_trips(["2024-12"], 400, seed=9, damage=0.05)
        + [make_trip()] * 200
    )
    scores = [row.anomaly_score for row in anomalies.score_anomalies(silver).collect()]
    assert len(scores) == silver.count()
    assert all(0 <= score < math.inf for score in scores)
