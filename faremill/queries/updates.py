"""Queries that validate late-arriving and reissued files and apply them to the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from faremill.columns import INGESTED_AT, SOURCE_FILE
from faremill.operators import cleaning, deliveries, reports
from faremill.plans import layers, refresh, updates, verification
from faremill.queries import inputs
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive


def delivery_quality_gate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check each delivery against the refresh quality thresholds and report whether to load it."""
    archive = TripArchive(spark, archive_dir)
    return deliveries.evaluate_quality_gate(archive.deliveries(), archive.zones())


def delivery_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the records inserted, updated or deleted by a reissued file."""
    archive = TripArchive(spark, archive_dir)
    return deliveries.find_changed_records(archive.trips(), archive.deliveries())


def bronze_file_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert delivered files into Bronze, replacing earlier versions, and return the table."""
    archive = TripArchive(spark, archive_dir)
    lake = Lakehouse.scratch(spark, incremental=True)
    layers.ingest_bronze(lake, archive.trips())
    updates.upsert_bronze(lake, archive.deliveries())
    return lake.bronze.read().drop(INGESTED_AT)


def silver_incremental_update(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reprocess only the delivered files, then summarize Silver by month and source file."""
    lake = Lakehouse.scratch(spark, incremental=True)
    layers.store_silver(lake, inputs.silver(spark, archive_dir))
    updates.update_silver(lake, *_clean_deliveries(TripArchive(spark, archive_dir)))
    grouped_trips = lake.silver.read().groupBy("pickup_month", SOURCE_FILE)
    return grouped_trips.agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        expr("count_if(pickup_borough IS NULL) AS unmatched_pickups"),
    )


def gold_incremental_update(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Update Gold from only the delivered files and return the union of the four reports."""
    lake = Lakehouse.scratch(spark, incremental=True)
    layers.write_gold(lake, inputs.silver(spark, archive_dir))
    updates.update_gold(lake, *_clean_deliveries(TripArchive(spark, archive_dir)))
    return reports.union_reports(layers.read_gold_reports(lake))


def late_file_refresh(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rerun a full refresh with the delivered files and return its quality report."""
    archive = TripArchive(spark, archive_dir)
    lake = Lakehouse.scratch(spark)
    refresh.refresh(lake, archive)
    updated_source = updates.SourceWithDeliveries(archive, archive.deliveries())
    return refresh.refresh(lake, updated_source).report(spark)


def gold_snapshot_diff(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Diff the published report rows against a rebuild that includes the delivered files."""
    archive = TripArchive(spark, archive_dir)
    lake = inputs.build_lake_with_snapshots(spark, archive_dir)
    (trip_count,) = lake.totals.read().agg(reports.total_trip_count()).first()
    previous_row_counts = {"bronze": archive.trips().count(), "silver": trip_count}
    updated_source = updates.SourceWithDeliveries(archive, archive.deliveries())
    return verification.verify(lake, updated_source, previous_row_counts).differences


def _clean_deliveries(archive: TripArchive) -> tuple[list[str], DataFrame]:
    changed_files, raw_df = updates.get_latest_deliveries(archive.deliveries())
    return changed_files, cleaning.silver_trips(raw_df, archive.zones())
