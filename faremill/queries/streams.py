"""Queries that replay an archive through the streaming jobs, one year at a time.

Each job runs once per year of data and stops between runs. Every run after the first resumes from
the checkpoint and picks up one new table with additional columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from faremill.columns import SOURCE_FILE
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive
from faremill.sources.tables import Table
from faremill.streaming import distinct, layers, monitors


def stream_bronze_ingest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream into Bronze and return the row count, non-null fee count and fare total per file."""
    bronze_df = _replay_stream(TripArchive(spark, archive_dir), layers.stream_bronze)
    return bronze_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("row_count"),
        count("cbd_congestion_fee").alias("fee_rows"),
        F.sum("fare_amount").alias("fare_total"),
    )


def stream_silver_build(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream valid trips into Silver, quarantine the rejected rows and return Silver."""
    archive = TripArchive(spark, archive_dir)
    return _replay_stream(archive, layers.stream_silver, archive.zones())


def stream_hourly_zone_demand(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate hourly trips and revenue by pickup location, excluding out-of-range dates."""
    return _replay_stream(
        TripArchive(spark, archive_dir), monitors.stream_hourly_demand
    )


def stream_quality_monitor(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the shares of removed and unmatched rows by file and vendor, with their alerts."""
    archive = TripArchive(spark, archive_dir)
    return _replay_stream(archive, monitors.stream_quality, archive.zones())


def stream_distinct_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each distinct meter record once."""
    return _replay_stream(TripArchive(spark, archive_dir), distinct.stream_distinct)


def _replay_stream(
    archive: TripArchive, job: Callable[..., Table], *lookups: DataFrame
) -> DataFrame:
    lake = Lakehouse.scratch(archive.spark)
    yearly_tables = archive.trip_tables
    for num_tables in range(1, len(yearly_tables) + 1):
        sink_table = job(
            lake, archive.only(*yearly_tables[:num_tables]).stream(), *lookups
        )
    return sink_table.read()
