"""Streaming results match batch results regardless of batching, ordering, restarts or replays."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from faremill.operators import cleaning, deliveries, reports
from faremill.plans import layers
from faremill.sources.parquet import NANOS_AS_LONG_CONF, stream_files
from faremill.sources.tables import Table
from faremill.streaming import distinct, monitors
from faremill.streaming import layers as streamed
from tests.compare import assert_same_rows
from tests.made_up import (
    POST_FEE_PICKUP,
    file_name,
    write_monthly_file,
    generate_random_trips,
    rewrite_with_nanoseconds,
    make_trip,
)

DUPLICATE_TRIP = make_trip("2024-11-30 23:30")
# Files arrive out of order. The second batch adds the fee column and duplicates an earlier record.
INPUT_BATCHES = [
    {
        "2024-12": [
            *generate_random_trips(["2024-12"], 60, 1, 0.05),
            DUPLICATE_TRIP,
            make_trip("2033-08-19"),
        ]
    },
    {
        "2025-01": [
            *generate_random_trips(["2025-01"], 60, 2, 0.05),
            DUPLICATE_TRIP,
            make_trip("2024-12-31 23:10"),
        ],
        "2024-11": [
            *generate_random_trips(["2024-11"], 60, 3, 0.05),
            DUPLICATE_TRIP,
            DUPLICATE_TRIP,
        ],
    },
]


@pytest.fixture
def crash_once(monkeypatch):
    """Make the next table write fail right after its commit, before Spark checkpoints the batch."""
    original_commit = Table._commit

    def commit_and_crash(table, version):
        monkeypatch.setattr(Table, "_commit", original_commit)
        original_commit(table, version)
        raise OSError("power cut")

    return lambda: monkeypatch.setattr(Table, "_commit", commit_and_crash)


@pytest.fixture
def run_roughly(empty_lake, crash_once):
    """Run a job over all input, one file per micro-batch, with a crash and a no-op restart."""

    def run(job, *lookups):
        def run_stream():
            return job(
                empty_lake, empty_lake.landing.stream(files_per_batch=1), *lookups
            )

        for month, records in INPUT_BATCHES[0].items():
            write_monthly_file(empty_lake.landing.path, month, records)
        run_stream()
        for month, records in INPUT_BATCHES[1].items():
            os.utime(
                write_monthly_file(empty_lake.landing.path, month, records), (0, 1e9)
            )
        crash_once()
        with pytest.raises(Exception, match="power cut"):
            run_stream()
        run_stream()
        return run_stream().read()

    return run


def test_bronze_ingests_each_row_exactly_once(empty_lake, run_roughly):
    bronze_df = run_roughly(streamed.stream_bronze)
    raw_df = empty_lake.landing.trips()
    assert_same_rows(bronze_df.select(raw_df.columns), raw_df)
    assert bronze_df.filter("_ingested_at IS NULL").isEmpty()


def test_stream_resumes_after_type_widening(empty_lake):
    for month, passenger_count in (("2023-12", 2), ("2024-12", 1.5)):
        write_monthly_file(
            empty_lake.landing.path, month, [make_trip(passenger_count=passenger_count)]
        )
        bronze = streamed.stream_bronze(empty_lake, empty_lake.landing.stream())
    assert_same_rows(
        bronze.read().select("passenger_count", "rate_code"), [(2.0, None), (1.5, 1)]
    )


@pytest.mark.parametrize(
    "waves",
    [
        [["2023-11", "2023-12", "2024-12", "2025-01"]],
        [["2025-01"], ["2023-12", "2024-12"], ["2023-11"]],
    ],
)
def test_stream_matches_batch_read_across_schema_versions(empty_lake, configure, waves):
    configure({NANOS_AS_LONG_CONF: "false"})
    for months in waves:
        for month in months:
            path = write_monthly_file(
                empty_lake.landing.path,
                month,
                generate_random_trips([month], 20, seed=1),
            )
            if month == "2023-11":
                rewrite_with_nanoseconds(path)
        bronze = streamed.stream_bronze(empty_lake, empty_lake.landing.stream())
    raw_df = empty_lake.landing.trips()
    assert_same_rows(bronze.read().select(raw_df.columns), raw_df)


def test_routes_each_row_to_silver_or_quarantine(empty_lake, run_roughly, zones):
    silver_df = run_roughly(streamed.stream_silver, zones)
    raw_df = empty_lake.landing.trips()
    rejected_df = cleaning.get_rejected_rows(raw_df)
    assert_same_rows(silver_df, cleaning.silver_trips(raw_df, zones))
    assert_same_rows(
        empty_lake.quarantine.read().select(rejected_df.columns), rejected_df
    )


def test_gold_reports_match_full_rebuild(empty_lake, run_roughly, zones):
    run_roughly(streamed.stream_gold, zones)
    silver_df = cleaning.silver_trips(empty_lake.landing.trips(), zones)
    for name, report_df in layers.read_gold_reports(empty_lake).items():
        assert_same_rows(report_df, reports.report(name, silver_df), tolerance=0)


def test_out_of_month_trips_cause_no_data_loss_in_hourly_demand(
    empty_lake, run_roughly
):
    hourly_df = run_roughly(monitors.stream_hourly_demand)
    out_of_month = {
        (datetime(2033, 8, 19), "2024-12"),
        (DUPLICATE_TRIP["tpep_pickup_datetime"], "2025-01"),
    }
    out_of_month = {
        (pickup_time, file_name(month)) for pickup_time, month in out_of_month
    }
    expected = {}
    for row in cleaning.clean_trips(empty_lake.landing.trips()).collect():
        if (row.pickup_datetime, row["_source_file"]) not in out_of_month:
            hour = row.pickup_datetime.replace(minute=0, second=0)
            expected.setdefault((hour, row.pickup_location_id), []).append(
                row.total_amount
            )
    assert_same_rows(
        hourly_df,
        [(*key, len(amounts), sum(amounts)) for key, amounts in expected.items()],
    )
    out_of_month_df = (
        empty_lake.table(monitors.OUT_OF_MONTH_TRIPS)
        .read()
        .select("pickup_datetime", "_source_file")
    )
    assert_same_rows(out_of_month_df, list(out_of_month))


def test_quality_metrics_are_cumulative(empty_lake, run_roughly, zones):
    status_df = run_roughly(monitors.stream_quality, zones)
    raw_df = empty_lake.landing.trips()
    expected_df = deliveries.compute_cleaning_metrics(
        raw_df, zones, ["_source_file", "vendorid"]
    )
    assert_same_rows(status_df.drop("status"), expected_df)


def test_quality_alarm_clears_after_enough_valid_rows(empty_lake, zones):
    def ingest_and_get_status(part: str, records: list[dict]) -> str:
        write_monthly_file(
            empty_lake.landing.path,
            "2025-01",
            records,
            f"{file_name('2025-01')}/{part}.parquet",
        )
        table = monitors.stream_quality(empty_lake, empty_lake.landing.stream(), zones)
        return table.read().first().status

    assert (
        ingest_and_get_status("a", [make_trip(POST_FEE_PICKUP, fare_amount=0.0)])
        == "alarm"
    )
    assert ingest_and_get_status("b", [make_trip(POST_FEE_PICKUP)] * 9) == "ok"


def test_deduplicates_across_restarts_and_schema_changes(empty_lake, run_roughly):
    deduplicated_df = run_roughly(distinct.stream_distinct)
    expected_df = empty_lake.landing.trips().drop("_source_file").distinct()
    assert_same_rows(deduplicated_df.select(expected_df.columns), expected_df)


def test_keeps_latest_delivery_when_split_or_out_of_order(
    empty_lake, raw_of, crash_once, tmp_path
):
    def make_delivery_record(day: int, fare: float, **overrides) -> dict:
        return make_trip(
            POST_FEE_PICKUP,
            fare_amount=fare,
            delivered_at=datetime(2025, 5, day),
            **overrides,
        )

    def run_stream():
        names = sorted(path.name for path in (tmp_path / "inbox").iterdir())
        stream = stream_files(empty_lake.spark, str(tmp_path / "inbox"), names)
        return streamed.stream_deliveries(empty_lake, stream)

    batches = [
        ([make_delivery_record(2, 1.0)], [1.0]),
        (
            [
                make_delivery_record(3, 2.0),
                make_delivery_record(2, 3.0),
                make_delivery_record(9, 4.0, source_file="notes.txt"),
            ],
            [2.0],
        ),
        ([make_delivery_record(1, 5.0)], [2.0]),
        ([make_delivery_record(3, 2.0), make_delivery_record(3, 6.0)], [2.0, 2.0, 6.0]),
    ]
    for batch_index, (records, expected_fares) in enumerate(batches):
        raw_of(records).write.parquet(str(tmp_path / "inbox" / str(batch_index)))
        if batch_index == len(batches) - 1:
            crash_once()
            with pytest.raises(Exception, match="power cut"):
                run_stream()
        assert (
            sorted(row.fare_amount for row in run_stream().read().collect())
            == expected_fares
        )


def test_stream_rejects_table_populated_by_batch_job(lake):
    layers.ingest_bronze(lake, lake.landing.trips())
    with pytest.raises(Exception, match="rows that this stream did not write"):
        streamed.stream_bronze(lake, lake.landing.stream())
    assert lake.bronze.read().count() == 10
