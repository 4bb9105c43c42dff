"""Shared input DataFrames and lakehouse builders for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.operators import cleaning
from faremill.plans import layers, refresh
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive


def raw(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load all raw trips for the study period."""
    return TripArchive(spark, archive_dir).trips()


def load_cleaned_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load valid trips without joining zone names or persisting the result."""
    return cleaning.clean_trips(raw(spark, archive_dir))


def silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return Silver unmaterialized, so filter pushdown and column pruning reach the raw scan."""
    archive = TripArchive(spark, archive_dir)
    return cleaning.silver_trips(archive.trips(), archive.zones())


def load_silver_with_prior_year(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return unmaterialized Silver for the study period and the same months of the prior year."""
    archive = TripArchive(spark, archive_dir).with_prior_year()
    return cleaning.silver_trips(archive.trips(), archive.zones())


def build_lake_with_silver(spark: SparkSession, archive_dir: str) -> Lakehouse:
    """Build a scratch lakehouse containing Silver."""
    lake = Lakehouse.scratch(spark)
    layers.store_silver(lake, silver(spark, archive_dir))
    return lake


def build_lake_with_snapshots(spark: SparkSession, archive_dir: str) -> Lakehouse:
    """Build a scratch lakehouse with Gold and its published snapshots; no other layer is needed."""
    lake = Lakehouse.scratch(spark)
    layers.write_gold(lake, silver(spark, archive_dir))
    layers.export_gold(lake)
    return lake


def build_lake_with_all_layers(archive: TripArchive) -> Lakehouse:
    """Build a scratch lakehouse with Bronze, Silver and Gold, skipping quality checks."""
    lake = Lakehouse.scratch(archive.spark)
    refresh.build_all(lake, archive)
    return lake
