"""Evaluate individual data quality checks as a refresh would, without persisting any layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.operators import checks, reports
from faremill.queries import inputs
from faremill.sources.raw import TripArchive


def bronze_not_empty(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that there is at least one raw row (blocking)."""
    return _dry_run(spark, archive_dir, "bronze_not_empty")


def bronze_schema_evolved(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that the fee column exists if files from the fee's start year are present (warning)."""
    return _dry_run(spark, archive_dir, "bronze_schema_evolved")


def silver_no_negative_fares(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that no fare or total amount is zero or negative (blocking)."""
    return _dry_run(spark, archive_dir, "silver_no_negative_fares")


def silver_valid_durations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that every trip duration is between one minute and one day (blocking)."""
    return _dry_run(spark, archive_dir, "silver_valid_durations")


def silver_values_in_range(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that distances, passenger counts and timestamp ordering are valid (blocking)."""
    return _dry_run(spark, archive_dir, "silver_values_in_range")


def silver_no_null_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that the columns required by the reports contain no nulls (blocking)."""
    return _dry_run(spark, archive_dir, "silver_no_null_keys")


def silver_reconciles_with_bronze(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that cleaning adds no rows and stays within the removal threshold (blocking)."""
    return _dry_run(spark, archive_dir, "silver_reconciles_with_bronze")


def silver_zones_resolved(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that the share of pickups without a borough is within the threshold (warning)."""
    return _dry_run(spark, archive_dir, "silver_zones_resolved")


def gold_demand_reconciles_with_silver(
    spark: SparkSession, archive_dir: str
) -> DataFrame:
    """Check that the hourly demand report's trip count matches Silver (non-blocking)."""
    return _dry_run(spark, archive_dir, "gold_demand_reconciles_with_silver")


def gold_congestion_impact_has_both_eras(
    spark: SparkSession, archive_dir: str
) -> DataFrame:
    """Check that the congestion impact report contains both eras (non-blocking)."""
    return _dry_run(spark, archive_dir, "gold_congestion_impact_has_both_eras")


def _dry_run(spark: SparkSession, archive_dir: str, check_name: str) -> DataFrame:
    archive = TripArchive(spark, archive_dir)
    if check_name.startswith("bronze"):
        report_df = checks.run_bronze_checks(archive.trips())
    elif check_name.startswith("silver"):
        report_df = checks.run_silver_checks(
            inputs.silver(spark, archive_dir), archive.trips()
        )
    else:
        silver_df = inputs.silver(spark, archive_dir)
        demand_df = reports.report(reports.DEMAND_REPORT, silver_df)
        report_df = checks.run_gold_checks(
            demand_df, reports.report(reports.IMPACT_REPORT, silver_df), silver_df
        )
    return report_df.filter(report_df.check_name == check_name)
