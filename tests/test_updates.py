"""Incremental updates match a full rebuild and leave unaffected partitions unchanged."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from faremill import Lakehouse
from faremill.operators import deliveries, reports
from faremill.plans import layers, updates
from faremill.plans.refresh import build_all, refresh
from tests.compare import assert_same_rows
from tests.made_up import POST_FEE_PICKUP, file_name, write_monthly_file, make_trip

DECEMBER_FILE = file_name("2024-12")
JANUARY_FILE = file_name("2025-01")


def delivered(day: int, *records: dict) -> list[dict]:
    return [record | {"delivered_at": datetime(2025, 5, day)} for record in records]


OLDER_BATCH = delivered(1, make_trip(POST_FEE_PICKUP, fare_amount=1.0))
NEWER_BATCH = delivered(
    2,
    *[make_trip(POST_FEE_PICKUP, route=(4, 3))] * 2,
    make_trip("2024-12-31 23:50", source_file=JANUARY_FILE),
    make_trip("2025-04-01"),
    make_trip("2025-04-01", source_file=file_name("2025-04") + ".tmp"),
)


@pytest.fixture
def built(lake) -> Lakehouse:
    incremental_lake = lake.with_settings(incremental=True)
    write_monthly_file(
        lake.landing.path,
        "2025-01",
        [make_trip(POST_FEE_PICKUP), make_trip("2024-10-05")],
    )
    build_all(incremental_lake, lake.landing)
    return incremental_lake


def sum_hourly_demand_trips(lake: Lakehouse) -> int:
    return sum(row.trips for row in lake.gold(reports.DEMAND_REPORT).read().collect())


def assert_same_layers(actual: Lakehouse, expected: Lakehouse) -> None:
    columns = expected.bronze.read().drop("_ingested_at").columns
    assert_same_rows(
        actual.bronze.read().select(columns), expected.bronze.read().select(columns)
    )
    assert_same_rows(actual.silver.read(), expected.silver.read())
    gold_dfs = (
        reports.union_reports(layers.read_gold_reports(lake))
        for lake in (actual, expected)
    )
    assert_same_rows(*gold_dfs, tolerance=0)


@pytest.mark.parametrize(
    "arrivals", [(OLDER_BATCH, NEWER_BATCH), (NEWER_BATCH, OLDER_BATCH, NEWER_BATCH)]
)
def test_updates_in_any_order_match_full_rebuild(spark, built, raw_of, zones, arrivals):
    for records in arrivals:
        assert updates.run_gated_update(built, raw_of(records), zones).ok
        assert sum_hourly_demand_trips(built) == built.silver.read().count()
    rebuilt = Lakehouse.scratch(spark)
    build_all(
        rebuilt,
        updates.SourceWithDeliveries(built.landing, raw_of(OLDER_BATCH + NEWER_BATCH)),
    )
    assert_same_layers(built, rebuilt)
    assert built.silver.read({"month": [date(2024, 10, 1)]}).isEmpty()
    assert built.silver.read({"month": [date(2024, 12, 1)]}).count() == 3 + 1


def test_update_does_not_read_or_rewrite_unchanged_files(built, raw_of, zones):
    def list_december_part_files() -> list[Path]:
        dfs = (
            table.read({"file": [DECEMBER_FILE]})
            for table in (built.bronze, built.silver)
        )
        return sorted(
            Path(unquote(urlparse(uri).path)) for df in dfs for uri in df.inputFiles()
        )

    unchanged_files = list_december_part_files()
    # Deliberately corrupt these part files so that any attempt to read them fails.
    for part_file in unchanged_files:
        part_file.write_bytes(b"not parquet")

    assert updates.upsert_bronze(built, raw_of(NEWER_BATCH)) == [
        JANUARY_FILE,
        file_name("2025-04"),
    ]
    updates.sync_silver(built, zones)
    updates.sync_gold(built)
    assert list_december_part_files() == unchanged_files
    assert sum_hourly_demand_trips(built) == 3 + 4


def test_redelivery_without_valid_trips_removes_previous_trips(built, raw_of, zones):
    redelivery_df = raw_of(delivered(1, make_trip(POST_FEE_PICKUP, fare_amount=0.0)))
    updates.run_gated_update(
        built.with_settings(max_removed_share=0.7), redelivery_df, zones
    )
    assert [
        row.congestion_era for row in built.gold(reports.IMPACT_REPORT).read().collect()
    ] == ["before"]


def test_update_cannot_bypass_quality_gate_after_blocked_refresh(
    spark, built, raw_of, zones
):
    february_records = [make_trip("2025-02-01")] * 5 + [
        make_trip("2025-02-01", fare_amount=0.0)
    ] * 30
    write_monthly_file(built.landing.path, "2025-02", february_records)
    assert not refresh(built, built.landing).ok
    assert not updates.run_gated_update(built, raw_of(NEWER_BATCH), zones).ok
    assert {built.gold(name).current().number for name in reports.REPORTS} == {1}

    # With a higher threshold, an update also propagates the data loaded by the blocked runs.
    march_records = delivered(3, make_trip("2025-03-01"))
    result = updates.run_gated_update(
        built.with_settings(max_removed_share=0.9), raw_of(march_records), zones
    )
    assert result.ok
    assert sum_hourly_demand_trips(built) == result.built["silver"] == 3 + 5 + 4 + 1
    rebuilt = Lakehouse.scratch(spark)
    build_all(
        rebuilt,
        updates.SourceWithDeliveries(
            built.landing, raw_of(NEWER_BATCH + march_records)
        ),
    )
    assert_same_layers(built, rebuilt)


def test_partial_update_is_not_marked_complete_and_next_update_recovers(
    built, raw_of, zones
):
    updates.upsert_bronze(built, raw_of(NEWER_BATCH))
    updates.update_silver(built, [], built.silver.read().limit(0))
    assert built.silver.current().notes == {layers.BUILT_FROM: 1}
    assert updates.run_gated_update(built, raw_of([make_trip("2025-03-01")]), zones).ok
    assert sum_hourly_demand_trips(built) == 3 + 4 + 1


def test_upsert_requires_bronze_partitioned_by_file(lake, raw_of):
    layers.ingest_bronze(lake, lake.landing.trips())
    with pytest.raises(ValueError, match="not laid out by file"):
        updates.upsert_bronze(lake, raw_of(NEWER_BATCH))


def test_quality_gate_falls_back_to_latest_passing_delivery(raw_of, zones):
    raw_df = raw_of(
        OLDER_BATCH
        + delivered(
            3, make_trip(POST_FEE_PICKUP), make_trip(POST_FEE_PICKUP, passenger_count=0)
        )
    )
    verdicts_df = deliveries.evaluate_quality_gate(raw_df, zones)
    assert_same_rows(
        verdicts_df.select("verdict", "to_load"), [("passed", True), ("blocked", False)]
    )
    assert_same_rows(
        deliveries.get_accepted_rows(raw_df, verdicts_df), raw_of(OLDER_BATCH)
    )
