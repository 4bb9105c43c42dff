"""Test the landing folder, zone lookup, snapshots, views and scratch space."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremill.operators import profiles
from faremill.session import create_small_df
from faremill.sources import files, scratch, views
from faremill.sources.parquet import NANOS_AS_LONG_CONF
from faremill.sources.raw import LandingFolder, TripArchive
from faremill.sources.zones import parse_zone_lines, read_zone_csv
from tests.compare import assert_same_rows
from tests.made_up import (
    POST_FEE_PICKUP,
    ZONES,
    csv_line,
    file_name,
    write_monthly_file,
    rewrite_with_nanoseconds,
    make_trip,
)


def test_folder_without_monthly_files_raises(spark, tmp_path):
    write_monthly_file(
        tmp_path, "2025-01", [make_trip()], name="yellow_tripdata_2025-01.parquet.tmp"
    )
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError, match=r"yellow_tripdata_\*\.parquet"):
            LandingFolder(spark, str(folder)).trips()
    with pytest.raises(FileNotFoundError, match="trips_2024"):
        TripArchive(spark, str(tmp_path)).trips()


def test_source_file_column_holds_top_level_file_name(spark, tmp_path):
    folder = tmp_path / "raw [1] 100%"
    special_char_name = "yellow_tripdata_a b+%41,{é}.parquet"
    write_monthly_file(folder, "2024-12", [make_trip()])
    write_monthly_file(folder, "2025-01", [make_trip()] * 2, name=special_char_name)
    for part in ("a", "b", "c"):
        write_monthly_file(
            folder,
            "2025-02",
            [make_trip()],
            name=f"{file_name('2025-02')}/part-{part}.parquet",
        )
    for ignored_name in (
        "green_tripdata_2025-01.parquet",
        "YELLOW_TRIPDATA_2025-01.PARQUET",
    ):
        write_monthly_file(folder, "2025-01", [make_trip()], name=ignored_name)

    counts = LandingFolder(spark, str(folder)).trips().groupBy("_source_file").count()
    assert dict(counts.collect()) == {
        file_name("2024-12"): 1,
        special_char_name: 2,
        file_name("2025-02"): 3,
    }


def test_landing_folder_handles_schema_drift(spark, tmp_path):
    write_monthly_file(tmp_path, "2023-11", [make_trip(passenger_count=2)])
    write_monthly_file(tmp_path, "2023-12", [])
    write_monthly_file(tmp_path, "2024-12", [make_trip(passenger_count=1.5)])
    path = write_monthly_file(tmp_path, "2025-01", [make_trip(POST_FEE_PICKUP)])
    retyped_table = (
        pq.read_table(path)
        .drop_columns("rate_code")
        .append_column("Rate_Code", [["flat"]])
    )
    pq.write_table(retyped_table.append_column("airport.fee", [[1.75]]), path)

    landing = LandingFolder(spark, str(tmp_path))
    columns = ("passenger_count", "rate_code", "cbd_congestion_fee", "`airport.fee`")
    assert_same_rows(
        landing.trips().select(*columns),
        [(2.0, None, None, None), (1.5, "1", None, None), (1.0, "flat", 0.75, 1.75)],
    )

    counts = profiles.count_raw_file_rows(landing.listing(), landing.trips())
    assert dict(counts.collect())[file_name("2023-12")] == 0
    drift = profiles.detect_schema_drift(landing.file_schemas()).filter(
        "drift != 'same'"
    )
    december_drift = drift.filter(drift.source_file == file_name("2024-12"))
    assert dict(december_drift.select("column_name", "drift").collect()) == {
        "passenger_count": "retyped",
        "rate_code": "added",
        "payment_type": "retyped",
    }


def test_nanosecond_timestamps_are_truncated_to_microseconds(
    spark, tmp_path, configure
):
    configure({NANOS_AS_LONG_CONF: "false"})
    # One timestamp is before the Unix epoch; the other is in the session time zone's DST gap.
    times = [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(2024, 3, 10, 2, 30)]
    for part in ("a", "b"):
        path = write_monthly_file(
            tmp_path,
            "2024-03",
            [make_trip(times[1])],
            f"{file_name('2024-03')}/{part}.parquet",
        )
    for nanos_path in (
        path,
        write_monthly_file(tmp_path, "2023-12", [make_trip(time) for time in times]),
    ):
        rewrite_with_nanoseconds(nanos_path)
    pickups = (
        LandingFolder(spark, str(tmp_path)).deliveries().select("tpep_pickup_datetime")
    )
    assert pickups.dtypes[0][1] == "timestamp_ntz"
    assert_same_rows(pickups, [(times[0],), *[(times[1],)] * 3])


def test_delivered_at_is_latest_part_file_mtime(spark, tmp_path):
    times = [datetime(2025, 3, 9, hour, 30) for hour in (2, 7)]
    for time in times:
        part = f"{file_name('2025-02')}/{time.hour}.parquet"
        path = write_monthly_file(tmp_path, "2025-02", [make_trip()], name=part)
        os.utime(path, (0, time.replace(tzinfo=UTC).timestamp()))
    deliveries = LandingFolder(spark, str(tmp_path)).deliveries()
    assert [row.delivered_at for row in deliveries.collect()] == [max(times)] * 2


def test_zone_csv_preserves_text_exactly(empty_lake):
    assert_same_rows(empty_lake.landing.zones(), ZONES)


def test_zone_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "zones.csv"
    with pytest.raises(FileNotFoundError, match="zone lookup"):
        read_zone_csv(spark, str(path))
    path.write_text(
        'Zone,LocationID,Borough\r\n"Two\nlines",4,NULL\r\nNowhere,tbd,X\r\n'
    )
    zones = read_zone_csv(spark, str(path)).select("locationid", "borough", "zone_name")
    assert_same_rows(zones, [(4, "NULL", "Two\nlines")])


def parse_lines(spark, lines):
    return parse_zone_lines(
        create_small_df(spark, [(line,) for line in lines], "line_text string")
    )


def test_zone_parser_drops_malformed_lines_and_invalid_ids(spark):
    malformed_lines = [
        "",
        "LocationID,Borough,Zone,service_zone",
        "1,A,B",
        "1,A,B,C,D",
        " 1,A,B,C",
    ]
    invalid_id_lines = [f"{text},A,B,C" for text in ("-1", "1.0", "٣", "9" * 19, "")]
    valid_lines = [
        '"007", a ,"x\\",""',
        "7,N/A,NULL,",
        "7,N/A,NULL,",
        f'8,"{"ab" * 20000}",,',
    ]
    assert_same_rows(
        parse_lines(spark, malformed_lines + invalid_id_lines + valid_lines),
        [
            (7, " a ", "x\\", None),
            *[(7, "N/A", "NULL", None)] * 2,
            (8, "ab" * 20000, None, None),
        ],
    )


CSV_FIELD_STRATEGY = st.none() | st.text(alphabet="ab ,\"\\'灯", min_size=1, max_size=6)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(0, 10**18 - 1),
            CSV_FIELD_STRATEGY,
            CSV_FIELD_STRATEGY,
            CSV_FIELD_STRATEGY,
        ),
        min_size=30,
    )
)
def test_zone_lines_round_trip(spark, rows):
    assert_same_rows(parse_lines(spark, map(csv_line, rows)), rows)


def test_snapshot_is_single_file_overwritten_by_next_export(spark, empty_lake):
    snapshots = empty_lake.snapshots
    with pytest.raises(FileNotFoundError, match="export the reports first"):
        snapshots.read("report")
    snapshots.publish("report", spark.range(5, numPartitions=3))
    path = snapshots.publish("report", spark.range(2).selectExpr("string(id) AS name"))
    assert Path(path).is_file()
    assert pq.read_table(path).to_pydict() == {"name": ["0", "1"]}
    assert_same_rows(snapshots.read("report"), pa.table({"name": ["0", "1"]}))


def test_views_are_isolated_between_sessions(spark, empty_lake, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    empty_lake.bronze.replace(spark.range(3))
    empty_lake.silver.replace(spark.range(1).selectExpr("id AS b", "id AS a"))
    bronze_session = views.create_session_with_views(spark, t=empty_lake.bronze)
    silver_session = views.create_session_with_views(spark, t=empty_lake.silver)
    assert [
        views.query_scalar(session, "SELECT count(*) FROM t")
        for session in (bronze_session, silver_session)
    ] == [3, 1]
    assert views.query_scalar(bronze_session, "SELECT id FROM t WHERE id < 0") is None
    assert views.column_names(empty_lake.silver) == ["b", "a"]
    assert bronze_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert not spark.catalog.tableExists("t")


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )
    cluster_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_CONF: "hdfs:///scratch"}
    )
    assert scratch.shared_folder(cluster_session) == "hdfs:///scratch"


def test_workspace_deletes_only_its_own_checkpoints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    external_df = scratch.materialize(spark.range(1))
    with scratch.Workspace() as workspace:
        retained_df = workspace.keep(workspace.store(workspace.store(spark.range(3))))
        with pytest.raises(KeyError):
            workspace.release(external_df)
    with pytest.raises(KeyError):
        files.remove_temp_folder(spark, str(tmp_path))
    assert (
        len(list(tmp_path.iterdir())),
        external_df.count(),
        retained_df.count(),
    ) == (2, 1, 3)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
