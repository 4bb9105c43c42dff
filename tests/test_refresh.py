"""Test quality gates between layers, resuming failed runs, and verification."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, raise_error

from faremill.operators import cleaning, reports
from faremill.plans import layers
from faremill.plans.inventory import get_layer_tables
from faremill.plans.refresh import build_all, refresh
from faremill.plans.verification import verify
from tests.made_up import (
    POST_FEE_PICKUP,
    DECEMBER_TRIPS,
    JANUARY_TRIPS,
    write_monthly_file,
    make_trip,
)


def get_failed_checks(result) -> set[str]:
    return {name for name, passed in result.outcomes.items() if not passed}


def get_table_versions(lake) -> dict[str, int]:
    return {
        name: table.current().number for name, table in get_layer_tables(lake).items()
    }


def patch_silver_trips(monkeypatch, transform) -> None:
    original = cleaning.silver_trips
    monkeypatch.setattr(
        cleaning, "silver_trips", lambda *args: transform(original(*args))
    )


def test_warning_does_not_stop_run(spark, lake):
    result = refresh(lake, lake.landing)
    assert result.ok
    assert result.built == {"bronze": 10, "silver": 5, "gold": 9}
    assert len(result.outcomes) == 10
    assert get_failed_checks(result) == {"silver_zones_resolved"}
    metrics = {row.metric: row.metric_value for row in result.report(spark).collect()}
    assert (metrics["removed_share"], metrics["unmatched_share"]) == (0.5, 0.2)


def test_single_negative_fare_blocks_gold_write(spark, lake, monkeypatch):
    patch_silver_trips(
        monkeypatch,
        lambda df: df.union(df.limit(1).withColumn("fare_amount", lit(-1.0))),
    )
    result = refresh(lake, lake.landing)
    assert not result.ok
    assert "silver_no_negative_fares" in get_failed_checks(result)
    assert set(get_layer_tables(lake)) == {"bronze", "silver"}
    assert [row.status for row in result.steps(spark).collect()][-3:] == ["skipped"] * 3


def test_failed_quality_gate_preserves_reports_and_blocks_resume(lake):
    build_all(lake, lake.landing)
    strict_lake = lake.with_settings(max_removed_share=0.3)
    for resume in (False, True):
        result = refresh(strict_lake, lake.landing, resume)
        assert not result.ok
        assert "silver_reconciles_with_bronze" in get_failed_checks(result)
        assert get_table_versions(lake) == {
            "bronze": 2,
            "silver": 2,
            **dict.fromkeys(reports.REPORTS, 1),
        }


def test_empty_files_stop_run_at_bronze(empty_lake):
    write_monthly_file(empty_lake.landing.path, "2025-01", [])
    result = refresh(empty_lake, empty_lake.landing)
    assert (result.ok, result.built, get_failed_checks(result)) == (
        False,
        {"bronze": 0},
        {"bronze_not_empty"},
    )


def test_refresh_succeeds_with_only_pre_fee_files(empty_lake):
    write_monthly_file(empty_lake.landing.path, "2024-12", DECEMBER_TRIPS)
    result = refresh(empty_lake, empty_lake.landing)
    assert (result.ok, get_failed_checks(result)) == (
        True,
        {"gold_congestion_impact_has_both_eras"},
    )
    assert "cbd_congestion_fee" not in empty_lake.bronze.read().columns


def test_resume_rebuilds_only_stale_layers(lake, monkeypatch):
    build_all(lake, lake.landing)
    write_monthly_file(lake.landing.path, "2025-02", [make_trip("2025-02-01")])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch_silver_trips(
            patch, lambda df: df.withColumn("x", raise_error("disk full").cast("int"))
        )
        refresh(lake, lake.landing)
    assert lake.silver.read().count() == 5

    result = refresh(lake, lake.landing, resume=True)
    assert (result.ok, result.built) == (True, {"silver": 6, "gold": 10})
    assert set(get_table_versions(lake).values()) == {2}
    assert refresh(lake, lake.landing, resume=True).built == {}


def test_resume_rebuilds_bronze_after_failed_overwrite(lake, monkeypatch):
    layers.ingest_bronze(lake, lake.landing.trips())
    write_monthly_file(lake.landing.path, "2025-02", [make_trip("2025-02-01")])
    failure = raise_error("disk full").cast("int")
    with monkeypatch.context() as patch:
        patch.setattr(
            layers, "with_load_time", lambda raw: raw.withColumn("x", failure)
        )
        for _ in range(2):
            with pytest.raises(Exception, match="disk full"):
                refresh(lake, lake.landing)
    assert refresh(lake, lake.landing, resume=True).built == {
        "bronze": 11,
        "silver": 6,
        "gold": 10,
    }


def test_verification_detects_changed_reports_and_row_counts(lake):
    build_all(lake, lake.landing)
    layers.export_gold(lake)
    assert verify(lake, lake.landing).ok

    write_monthly_file(
        lake.landing.path,
        "2025-01",
        [*JANUARY_TRIPS, make_trip(POST_FEE_PICKUP, fare_amount=0.0)],
    )
    result = verify(lake, lake.landing)
    assert (result.ok, result.difference_count) == (False, 0)
    assert result.changed_counts == {"bronze": (10, 11)}

    write_monthly_file(
        lake.landing.path,
        "2025-01",
        [JANUARY_TRIPS[0] | {"tip_amount": 4.0}, *JANUARY_TRIPS[1:]],
    )
    result = verify(lake, lake.landing, expected_rows={"bronze": 10, "silver": 5})
    assert (result.ok, result.changed_counts) == (False, {})
    tips = result.differences.select("side", "avg_tip").collect()
    assert sorted(tips) == [("rebuilt", 4.0), ("snapshot", 3.0)]
    assert set(get_table_versions(lake).values()) == {1}
