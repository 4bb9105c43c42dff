"""Data profiling and audit queries for raw and cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.operators import audits, distributions, profiles
from faremill.plans import layers
from faremill.queries import inputs
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive


def raw_file_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the rows in each monthly file in the raw directory, before ingestion."""
    archive = TripArchive(spark, archive_dir)
    return profiles.count_raw_file_rows(archive.listing(), archive.trips())


def raw_file_schemas(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List each raw file's columns and types, flagging schema drift from the previous file."""
    return profiles.detect_schema_drift(
        TripArchive(spark, archive_dir).with_prior_year().file_schemas()
    )


def bronze_rows_per_file(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count raw rows per source file and in total."""
    return profiles.count_rows_per_file(inputs.raw(spark, archive_dir))


def bronze_null_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count null and non-null fee values per source file."""
    return profiles.profile_nulls(inputs.raw(spark, archive_dir))


def bronze_column_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each raw column per file."""
    return profiles.profile_columns(inputs.raw(spark, archive_dir))


def silver_trips_by_era(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count cleaned trips citywide before and after the fee start date."""
    return profiles.count_trips_by_era(inputs.load_cleaned_trips(spark, archive_dir))


def silver_top_boroughs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top five pickup boroughs by trip count."""
    return profiles.top_boroughs(inputs.silver(spark, archive_dir))


def silver_fee_by_era(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the citywide average fee before and after the fee start date."""
    return profiles.average_fee_by_era(inputs.load_cleaned_trips(spark, archive_dir))


def silver_overall_averages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the average fare and distance across all cleaned trips."""
    return profiles.overall_averages(inputs.load_cleaned_trips(spark, archive_dir))


def rejected_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the quarantine table and return each rejected row with the rules it violates."""
    lake = Lakehouse.scratch(spark)
    layers.build_quarantine(lake, inputs.raw(spark, archive_dir))
    return lake.quarantine.read()


def rule_failure_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count failures of each cleaning rule by file and vendor."""
    return audits.count_rule_failures(inputs.raw(spark, archive_dir))


def cleaning_sensitivity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recompute the impact metrics with one cleaning rule disabled at a time."""
    archive = TripArchive(spark, archive_dir)
    return audits.cleaning_sensitivity(archive.trips(), archive.zones())


def duplicate_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find duplicate records in the raw trips."""
    return audits.find_duplicate_records(inputs.raw(spark, archive_dir))


def out_of_month_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips dated outside their source file's month, and how many fall in a different era."""
    return audits.count_trips_by_month_offset(
        inputs.load_cleaned_trips(spark, archive_dir)
    )


def unmatched_locations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find location IDs that have no borough in the zone lookup."""
    zones_df = TripArchive(spark, archive_dir).zones()
    return audits.find_unmatched_locations(
        inputs.load_cleaned_trips(spark, archive_dir), zones_df
    )


def voided_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the reported revenue that was later reversed, by era and borough."""
    archive = TripArchive(spark, archive_dir)
    silver_df = inputs.silver(spark, archive_dir)
    return audits.voided_revenue(silver_df, archive.trips(), archive.zones())


def zone_revision_rebuild(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute how each borough's metrics would change with the revised zone lookup."""
    archive = TripArchive(spark, archive_dir)
    return audits.zone_revision_effect(
        archive.trips(), archive.zones(), archive.revised_zones()
    )


def monthly_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure drift in fare, distance and duration distributions between consecutive files."""
    return distributions.file_drift(inputs.load_cleaned_trips(spark, archive_dir))


def fare_outliers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find trips whose fare is more than twice the median for their route."""
    return distributions.find_fare_outliers(
        inputs.load_cleaned_trips(spark, archive_dir)
    )
