"""Test query plan scalability: predicate pushdown, broadcast size limits and skew handling."""

from __future__ import annotations

import io
import json
import re
from contextlib import redirect_stdout
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull, spark_partition_id, udf

from faremill.operators import checks, cleaning, deliveries, joins, ranks, reports
from faremill.plans import layers, updates
from faremill.queries import inputs, profiles
from faremill.sources import tables
from faremill.sources.raw import TripArchive
from faremill.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.made_up import file_name, generate_random_trips, make_trip


@pytest.fixture
def plan_of(configure):
    """Disable automatic broadcast joins and return a function that gets a physical plan as text."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 5000,
        }
    )

    def explain(df) -> str:
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
        return output.getvalue()

    return explain


@pytest.fixture
def task_memory(spark, tmp_path_factory):
    """Return a function that measures an action's peak task execution memory via an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    def measure(action, *args) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action(*args)
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return max(metrics["Peak On Heap Execution Memory"] for metrics in task_metrics)

    return measure


def replicate_in_single_partition(df, num_copies: int):
    copies = df.sparkSession.range(num_copies, numPartitions=1)
    return materialize(copies.crossJoin(broadcast(df)).drop("id"))


def test_silver_uses_one_filtered_scan_without_shuffle_or_python_udfs(
    spark, small_archive, plan_of
):
    archive = TripArchive(spark, small_archive)
    plan = plan_of(cleaning.silver_trips(archive.trips(), archive.zones()))
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("trips_2024.parquet") == 1
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan
    for pushed_filter in (
        "GreaterThan(fare_amount,0.0)",
        "LessThanOrEqual(passenger_count,6.0)",
    ):
        assert pushed_filter in plan


def test_single_report_prunes_columns_and_pushes_down_filters(awkward_silver, plan_of):
    silver = materialize(awkward_silver)
    routes_plan = plan_of(reports.report(reports.ROUTES_REPORT, silver))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", routes_plan)
    assert columns == "fare_amount:double,pickup_zone:string,dropoff_zone:string"
    assert "TakeOrderedAndProject" in routes_plan
    assert "EqualTo(pickup_borough,Manhattan)" in plan_of(
        reports.report(reports.IMPACT_REPORT, silver)
    )


def test_change_detection_scans_only_redelivered_files(
    spark, small_archive, plan_of, monkeypatch
):
    archive = TripArchive(spark, small_archive)
    changes = deliveries.find_changed_records(archive.trips(), archive.deliveries())
    assert plan_of(changes).count(f"EqualTo(source_file,{file_name('2025-02')})") == 2

    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    assert_same_rows(
        deliveries.find_changed_records(archive.trips(), archive.deliveries()), changes
    )


def test_monthly_partitioning_evaluates_rows_once_and_compacts_only_small_partitions(
    spark, empty_lake, silver_of, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_PART_BYTES", 20_000)
    out_of_month_trips = [
        make_trip("2024-10-05", source_file=file_name("2024-12"), vendorid=n)
        for n in range(40)
    ]
    silver = materialize(
        silver_of(
            generate_random_trips(["2024-12"], 4000, 0, 0) + out_of_month_trips
        ).repartition(4)
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_row = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()

    lake = empty_lake.with_settings(incremental=True)
    assert (
        layers.store_silver(lake, silver.filter(count_row())) == rows_read.value == 4040
    )
    partition_files = (
        lake.silver.read({"month": [date(2024, month, 1)]}).inputFiles()
        for month in (10, 12)
    )
    assert list(map(len, partition_files)) == [1, silver.rdd.getNumPartitions()]
    assert_same_rows(lake.silver.read(), silver)


def test_silver_write_task_memory_is_independent_of_row_count(
    empty_lake, silver_of, task_memory
):
    names = [file_name("2024-11"), file_name("2024-12")]
    records = [
        make_trip(f"2024-{n:02}-05", source_file=name)
        for n in range(3, 13)
        for name in names
    ]
    lake = empty_lake.with_settings(incremental=True)

    def measure_peak_memory(num_copies: int) -> tuple[int, int]:
        trips = replicate_in_single_partition(silver_of(records), num_copies)
        write_peak = task_memory(layers.store_silver, lake, trips)
        update_peak = task_memory(updates.update_silver, lake, names, trips)
        partition_counts = (
            lake.silver.read().groupBy("pickup_month", "_source_file").count()
        )
        assert_same_rows(
            partition_counts.select("count"), [(num_copies,)] * len(records)
        )
        return write_peak, update_peak

    assert measure_peak_memory(15_000) == measure_peak_memory(10)


def test_bronze_write_task_memory_is_independent_of_row_count(
    empty_lake, raw_of, task_memory
):
    records = [
        make_trip(f"2024-{n:02}-05", delivered_at=datetime(2025, 5, 1))
        for n in range(1, 13)
    ]
    lake = empty_lake.with_settings(incremental=True)

    def measure_peak_memory(num_copies: int) -> tuple[int, int]:
        raw_df = replicate_in_single_partition(raw_of(records), num_copies)
        write_peak = task_memory(
            layers.ingest_bronze, lake, raw_df.drop("delivered_at")
        )
        upsert_peak = task_memory(updates.upsert_bronze, lake, raw_df)
        partition_counts = (
            lake.bronze.read()
            .groupBy("_source_file", isnotnull("delivered_at"))
            .count()
        )
        assert_same_rows(
            partition_counts.drop("_source_file"), [(True, num_copies)] * len(records)
        )
        return write_peak, upsert_peak

    assert measure_peak_memory(25_000) == measure_peak_memory(10)


def test_bronze_write_avoids_sort_when_spark_defaults_are_set_explicitly(
    spark, empty_lake, raw_of, task_memory, configure
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    records = [
        make_trip(f"2024-{n:02}-05", delivered_at=datetime(2025, 5, 1))
        for n in range(1, 13)
    ]
    lake = empty_lake.with_settings(incremental=True)
    original_conf = spark.conf.getAll

    def measure_peak_memory(num_copies: int) -> tuple[int, int]:
        raw_df = replicate_in_single_partition(raw_of(records), num_copies)
        write_peak = task_memory(
            layers.ingest_bronze, lake, raw_df.drop("delivered_at")
        )
        return write_peak, task_memory(updates.upsert_bronze, lake, raw_df)

    assert measure_peak_memory(25_000) == measure_peak_memory(10)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("own", "used"), [("1g", "32m"), ("134217728", "32m"), ("5m", "5m")]
)
def test_partitioned_write_caps_split_size_and_restores_conf(
    spark, tmp_path, configure, own, used
):
    key = "spark.sql.files.maxPartitionBytes"
    table = tables.Table(spark, str(tmp_path))
    configure({key: own})
    get_task_conf = udf(lambda: TaskContext.get().getLocalProperty(key))
    table.replace(
        spark.range(1, numPartitions=1).select("id", get_task_conf()), {"part": "id"}
    )
    assert_same_rows(table.read(), [(0, used)])
    assert spark.conf.get(key) == own


def test_totals_at_both_grains_share_one_scan(spark, small_archive, plan_of):
    totals = reports.aggregate_report_totals(
        inputs.silver(spark, small_archive), ["_source_file"]
    )
    assert plan_of(totals).count("trips_2024.parquet") == 1


@pytest.mark.parametrize("audit", [profiles.voided_trips, profiles.duplicate_trips])
def test_audits_shuffle_only_candidate_rows(
    spark, medium_archive, as_if_huge, monkeypatch, audit
):
    silver = materialize(inputs.silver(spark, medium_archive))
    monkeypatch.setattr(inputs, "silver", lambda *_: silver)
    result = audit(spark, medium_archive)
    assert result.collect()
    with redirect_stdout(io.StringIO()) as plan:
        result.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()
    )
    assert 0 < max(map(float, shuffle_row_counts)) < silver.count() / 20


def test_silver_checks_share_one_scan(spark, awkward_silver, plan_of):
    plan = plan_of(
        checks.run_silver_checks(materialize(awkward_silver), spark.range(10))
    )
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_lookup_that_is_small_only_on_disk_is_not_broadcast(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)

    def get_join_plan(num_rows: int) -> str:
        lookup_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "id % 2 AS id", "repeat('x', 99) AS x"
        )
        return plan_of(spark.range(10).join(joins.materialize_lookup(lookup_df), "id"))

    assert "Broadcast" in get_join_plan(500)
    assert "Broadcast" not in get_join_plan(5000)


def test_skew_join_splits_hot_location_without_broadcast(
    raw_of, zones, as_if_huge, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_trips = [make_trip(route=(1, n % 9), vendorid=n) for n in range(3000)]
    silver = cleaning.silver_trips(
        raw_of(skewed_trips + [make_trip(route=(n, n)) for n in range(40)]), zones
    )
    assert len(silver.collect()) == 3040
    assert "skew=true" in plan_of(silver)


def test_running_totals_distribute_skewed_group_across_tasks(spark, as_if_huge):
    df = spark.range(4000).selectExpr(
        "IF(id % 10 > 1, NULL, id % 10) AS k", "id", "id % 7 AS n"
    )
    totals = ranks.add_running_totals(df, ["k"], "id", ["n"])
    window = Window.partitionBy("k")
    expected = df.select(
        "*", F.sum("n").over(window.orderBy("id")), F.sum("n").over(window)
    )
    assert_same_rows(totals, expected)
    skewed_df = totals.withColumn("task", spark_partition_id()).filter(
        "k IS NULL AND n_so_far >= 0"
    )
    assert (
        max(count for _, count in skewed_df.groupBy("task").count().collect())
        < 3200 / 2
    )


def test_running_totals_keep_range_boundaries_when_shuffle_output_is_lost(
    spark, as_if_huge
):
    df = spark.range(50_000).selectExpr("0 AS k", "id", "1L AS n")
    totals = ranks.add_running_totals(df, ["k"], "id", ["n"])
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    for _ in range(2):
        assert sorted(row.n_so_far - row.id for row in totals.collect()) == [1] * 50_000
        map_output_tracker.removeOutputsOnExecutor(executor_id)
