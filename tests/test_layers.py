"""End-to-end tests of ten trips from landing files to published reports, asserting on full tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from faremill import Settings
from faremill.operators import dashboard, profiles, reports
from faremill.plans import layers, refresh
from tests.compare import assert_same_rows
from tests.made_up import POST_FEE_PICKUP, file_name, generate_random_trips, make_trip

EXPECTED_TEN_TRIP_REPORTS = {
    reports.IMPACT_REPORT: [
        ("after", 1, 15.0, 3.0, 2.0, 10.0, 0.75),
        ("before", 2, 20.0, 3.0, 2.0, 15.0, 0.0),
    ],
    reports.DEMAND_REPORT: [(8, "before", 3, 18.33), (18, "after", 2, 15.0)],
    reports.REVENUE_REPORT: [
        ("Manhattan", "before", 2, 50.0, 25.0),
        ("Manhattan", "after", 1, 20.0, 20.0),
        ("Queens", "before", 1, 20.0, 20.0),
    ],
    reports.ROUTES_REPORT: [
        ("Midtown", "Upper East Side", 3, 18.33),
        ("Astoria", "Midtown", 1, 15.0),
    ],
}


def test_bronze_ingestion_is_idempotent(lake):
    assert [layers.ingest_bronze(lake, lake.landing.trips()) for _ in range(2)] == [
        10,
        10,
    ]
    bronze = lake.bronze.read()
    assert_same_rows(
        profiles.profile_nulls(bronze),
        [(file_name("2024-12"), 0, 7), (file_name("2025-01"), 3, 0)],
    )
    ((ingested_at,),) = bronze.select("_ingested_at").distinct().collect()
    assert ingested_at.microsecond == 0
    assert abs(datetime.now(UTC) - ingested_at.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )


def test_pipeline_end_to_end(lake):
    assert refresh.build_all(lake, lake.landing) == {
        "bronze": 10,
        "silver": 5,
        "gold": 9,
    }
    assert layers.build_quarantine(lake, lake.bronze.read()) == 5

    silver = lake.silver.read()
    assert_same_rows(
        silver[
            "congestion_era",
            "pickup_borough",
            "pickup_day_of_week",
            "cbd_congestion_fee",
        ],
        [
            *[("before", "Manhattan", "Tuesday", 0.0)] * 2,
            ("before", "Queens", "Tuesday", 0.0),
            ("after", "Manhattan", "Friday", 0.75),
            ("after", None, "Friday", 0.75),
        ],
    )
    assert_same_rows(profiles.count_trips_by_era(silver), [("after", 2), ("before", 3)])
    assert_same_rows(
        profiles.top_boroughs(silver),
        [(1, "Manhattan", 3), (2, "Queens", 1), (3, None, 1)],
    )
    assert_same_rows(
        profiles.average_fee_by_era(silver), [("after", 0.75), ("before", 0.0)]
    )
    assert_same_rows(profiles.overall_averages(silver), [(17.0, 2.0)])

    for name, path in layers.export_gold(lake).items():
        rows_in_file_order = [
            tuple(row.values()) for row in pq.read_table(path).to_pylist()
        ]
        assert rows_in_file_order == EXPECTED_TEN_TRIP_REPORTS[name]

    published_reports = layers.read_published_reports(lake)
    comparison = dashboard.compare_eras(published_reports[reports.IMPACT_REPORT])
    assert dict(comparison.select("metric", "change_text").collect()) == {
        "trips": "-50.0%",
        "avg_fare": "-25.0%",
        "avg_duration_min": "-33.3%",
        "avg_congestion_fee": None,
    }
    routes = dashboard.format_for_display(
        reports.ROUTES_REPORT, published_reports[reports.ROUTES_REPORT]
    )
    assert routes.columns == ["row_no", "From", "To", "Trips", "Avg fare ($)"]


def test_sort_report_restores_order_after_repartition(silver_of):
    silver = silver_of(
        [
            make_trip("2024-12-10 10:00"),
            make_trip("2024-12-10 02:00"),
            make_trip("2025-01-01 10"),
        ]
    )
    demand = reports.report(reports.DEMAND_REPORT, silver).repartition(3)
    sorted_rows = dashboard.sort_report(reports.DEMAND_REPORT, demand).collect()
    assert [row[:2] for row in sorted_rows] == [
        (2, "before"),
        (10, "after"),
        (10, "before"),
    ]


def test_top_routes_group_by_zone_name_and_break_ties_by_code_point(silver_of):
    routes = [(1, 2), (5, 2), (6, 2), (4, 4), (3, 1), (3, 3), (1, 99), (1, 9)]
    silver = silver_of([make_trip(route=route) for route in routes])
    top_routes = reports.report(reports.ROUTES_REPORT, silver, Settings(top_routes=4))
    assert [row[:3] for row in top_routes.collect()] == [
        ("Midtown", "Upper East Side", 2),
        ("Astoria", "Astoria", 1),
        ("Astoria", "Midtown", 1),
        ("Park Slope", "Park Slope", 1),
    ]


def test_average_tip_excludes_nulls(silver_of):
    silver = silver_of(
        [
            make_trip(tip_amount=None),
            make_trip(tip_amount=-1.0),
            make_trip(POST_FEE_PICKUP, tip_amount=None),
        ]
    )
    tips = reports.report(reports.IMPACT_REPORT, silver).select(
        "congestion_era", "avg_tip"
    )
    assert dict(tips.collect()) == {"before": -1.0, "after": None}


def test_compare_eras_returns_nulls_for_missing_era(silver_of):
    comparison = dashboard.compare_eras(
        reports.report(reports.IMPACT_REPORT, silver_of([make_trip()]))
    )
    assert [row[2:] for row in comparison.collect()] == [(None, None, None)] * 4


def test_reports_are_independent_of_partitioning_and_partial_aggregation(silver_of):
    silver = silver_of(
        generate_random_trips(["2024-11", "2024-12", "2025-01"], 600, seed=8)
    )

    def build_combined_report(totals):
        return reports.union_reports(
            {n: spec.build(totals) for n, spec in reports.REPORTS.items()}
        )

    totals_by_file = reports.aggregate_report_totals(
        silver.repartition(8), ["_source_file"]
    )
    overall_totals = reports.aggregate_report_totals(silver.coalesce(1))
    assert_same_rows(
        build_combined_report(reports.merge_totals(totals_by_file)),
        build_combined_report(overall_totals),
        tolerance=0,
    )
