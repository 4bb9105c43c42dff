"""Queries for data quality checks and quality-gated refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faremill.operators import checks, cleaning
from faremill.plans import history, layers, refresh, updates
from faremill.plans.inventory import get_table_stats
from faremill.queries import inputs
from faremill.settings import DEFAULTS
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive

_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
_TOTAL_CHARGES_SQL = " + ".join(f"coalesce({name}, 0)" for name in _CHARGE_COLUMNS)
# Violations in raw rows that are not covered by any cleaning rule.
BILLING_VIOLATIONS = {
    "negative_tip": "tip_amount < 0",
    "fee_before_start": (
        f"cbd_congestion_fee > 0 AND tpep_pickup_datetime < TIMESTAMP_NTZ '{DEFAULTS.fee_start}'"
    ),
    "missing_location": "pulocationid IS NULL OR dolocationid IS NULL",
    "total_below_fare": "total_amount < fare_amount",
    "total_mismatch": f"abs(total_amount - ({_TOTAL_CHARGES_SQL})) > 0.005",
}
STRICT_REMOVED_SHARE = 0.10


def quality_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run all ten checks on the persisted layers and return their results and metrics."""
    archive = TripArchive(spark, archive_dir)
    return refresh.check_all(inputs.build_lake_with_all_layers(archive), archive)


def silver_checks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the six checks on the Silver table that gate the Gold reports."""
    archive = TripArchive(spark, archive_dir)
    lake = Lakehouse.scratch(spark)
    layers.ingest_bronze(lake, archive.trips())
    layers.build_silver(lake, archive.zones())
    return refresh.check_layer(lake, "silver").drop("layer")


def silver_checks_unfiltered(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the six Silver checks without filtering out invalid raw rows."""
    archive = TripArchive(spark, archive_dir)
    raw_df = archive.trips()
    return checks.run_silver_checks(
        cleaning.unfiltered_trips(raw_df, archive.zones()), raw_df
    ).drop("layer")


def violation_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the raw rows matching each condition in :data:`BILLING_VIOLATIONS`."""
    raw_df = cleaning.with_fee_column(inputs.raw(spark, archive_dir))
    return checks.violation_counts(raw_df, BILLING_VIOLATIONS)


def gated_refresh(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run a full refresh and return the status of each step."""
    return refresh.refresh(
        Lakehouse.scratch(spark), TripArchive(spark, archive_dir)
    ).steps(spark)


def gated_refresh_old_schema(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Refresh from files that predate the fee column and return the status of each step."""
    archive = TripArchive(spark, archive_dir).only("trips_2024")
    return refresh.refresh(Lakehouse.scratch(spark), archive).steps(spark)


def gated_refresh_strict_limit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Refresh existing 2024 layers with a stricter removal threshold and return table stats."""
    archive = TripArchive(spark, archive_dir)
    lake = inputs.build_lake_with_all_layers(archive.only("trips_2024"))
    result = refresh.refresh(
        lake.with_settings(max_removed_share=STRICT_REMOVED_SHARE), archive
    )
    status_columns = {"rebuilt": col("version") > 1, "run_ok": lit(result.ok)}
    return get_table_stats(lake).withColumns(status_columns).drop("version")


def gated_update(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return table stats after each run: a refresh, a strict-threshold update, a normal update."""
    archive = TripArchive(spark, archive_dir)
    lake = Lakehouse.scratch(spark, incremental=True)
    strict_lake = lake.with_settings(max_removed_share=STRICT_REMOVED_SHARE)
    zones_df = archive.zones()

    def get_stats_after_run(run_no: int, result: refresh.RefreshResult) -> DataFrame:
        stats_df = get_table_stats(lake).drop("version")
        return stats_df.select(
            lit(run_no).alias("run_no"), "*", lit(result.ok).alias("run_ok")
        )

    first_run_df = get_stats_after_run(
        1, refresh.refresh(lake, archive.only("trips_2024"))
    )
    trips_2025_df = archive.only("trips_2025").trips()
    second_run_df = get_stats_after_run(
        2, updates.run_gated_update(strict_lake, trips_2025_df, zones_df)
    )
    third_run_df = get_stats_after_run(
        3, updates.run_gated_update(lake, archive.deliveries(), zones_df)
    )
    return first_run_df.union(second_run_df).union(third_run_df)


def refresh_run_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the run history of three refreshes, the second with a stricter removal threshold."""
    archive = TripArchive(spark, archive_dir)
    lake = Lakehouse.scratch(spark)
    strict_lake = lake.with_settings(max_removed_share=STRICT_REMOVED_SHARE)
    for target_lake, source in (
        (lake, archive.only("trips_2024")),
        (strict_lake, archive),
        (lake, archive),
    ):
        history.record_run(target_lake, refresh.refresh(target_lake, source))
    return history.with_previous_values(lake).select(
        "run_no", "step", "status", "metric", "metric_value", "previous_value", "run_ok"
    )
