"""Queries that build, publish and serve the Bronze, Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faremill.columns import quoted
from faremill.operators import dashboard, reports
from faremill.plans import layers
from faremill.plans.inventory import get_table_stats
from faremill.queries import inputs
from faremill.session import create_small_df
from faremill.sources import views
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive

LAYER_SCALAR_QUERIES = {
    "bronze_rows": "SELECT count(*) FROM raw",
    "removed_rows": "SELECT (SELECT count(*) FROM raw) - (SELECT count(*) FROM clean)",
    "pickup_zones": "SELECT count(DISTINCT pickup_zone) FROM clean",
    "trips_outside_revenue": """
        SELECT (SELECT count(*) FROM clean) - (SELECT coalesce(sum(trips), 0) FROM revenue)""",
}


def bronze_ingest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest all raw rows into Bronze and return them with their ingestion time and source file."""
    lake = Lakehouse.scratch(spark)
    layers.ingest_bronze(lake, inputs.raw(spark, archive_dir))
    return lake.bronze.read()


def bronze_schema_merge(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Append three schema versions to one table, merging columns and widening types."""
    archive = TripArchive(spark, archive_dir).with_prior_year()
    table = Lakehouse.scratch(spark).bronze
    batches = [archive.only(name).trips() for name in archive.trip_tables]
    for batch_df in batches:
        table.append(batch_df)
    merged_df = table.read()
    column_order = dict.fromkeys([*batches[-1].columns, *merged_df.columns])
    return merged_df.select(*map(quoted, column_order))


def silver_build(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the Silver table from the Bronze table and read it back."""
    archive = TripArchive(spark, archive_dir)
    lake = Lakehouse.scratch(spark)
    layers.ingest_bronze(lake, archive.trips())
    layers.build_silver(lake, archive.zones())
    return lake.silver.read()


def zone_lookup_scan(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse the revised zone lookup from CSV into typed rows."""
    return TripArchive(spark, archive_dir).revised_zones()


def gold_congestion_impact(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the impact report comparing Manhattan pickups before and after the fee."""
    return _build_and_read_report(spark, archive_dir, reports.IMPACT_REPORT)


def gold_demand_by_hour(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the report of trip count and average fare by hour of day and era."""
    return _build_and_read_report(spark, archive_dir, reports.DEMAND_REPORT)


def gold_revenue_by_borough(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the report of trip count and revenue by pickup borough and era."""
    return _build_and_read_report(spark, archive_dir, reports.REVENUE_REPORT)


def gold_top_routes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the report of the 20 busiest routes between named zones."""
    return _build_and_read_report(spark, archive_dir, reports.ROUTES_REPORT)


def gold_build(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rebuild all four Gold reports in one job and return their row counts."""
    lake = inputs.build_lake_with_silver(spark, archive_dir)
    total_rows = lit(sum(layers.build_gold(lake).values())).cast("bigint")
    return (
        get_table_stats(lake, reports.REPORTS)
        .drop("version")
        .withColumn("gold_rows_total", total_rows)
    )


def gold_export(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Publish the four Gold snapshots, read them back and return their union."""
    lake = inputs.build_lake_with_snapshots(spark, archive_dir)
    return reports.union_reports(layers.read_published_reports(lake))


def gold_snapshot_serve(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all published rows with their dashboard row numbers and labels."""
    snapshots = layers.read_published_reports(
        inputs.build_lake_with_snapshots(spark, archive_dir)
    )
    return dashboard.list_report_rows(
        {name: dashboard.format_for_display(name, df) for name, df in snapshots.items()}
    )


def era_comparison(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the published impact metrics for both eras and the change between them."""
    lake = Lakehouse.scratch(spark)
    totals_df = reports.aggregate_report_totals(inputs.silver(spark, archive_dir))
    layers.write_reports(lake, totals_df, [reports.IMPACT_REPORT])
    lake.snapshots.publish(
        reports.IMPACT_REPORT, lake.gold(reports.IMPACT_REPORT).read()
    )
    return dashboard.compare_eras(lake.snapshots.read(reports.IMPACT_REPORT))


def layer_views(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run scalar SQL queries against the persisted layers and return one row per query."""
    lake = inputs.build_lake_with_all_layers(TripArchive(spark, archive_dir))
    view_session = views.create_session_with_views(
        spark,
        raw=lake.bronze,
        clean=lake.silver,
        revenue=lake.gold(reports.REVENUE_REPORT),
    )
    results = {
        name: views.query_scalar(view_session, sql)
        for name, sql in LAYER_SCALAR_QUERIES.items()
    }
    results["silver_columns"] = len(views.column_names(lake.silver))
    return create_small_df(spark, results.items(), "question string, answer bigint")


def _build_and_read_report(
    spark: SparkSession, archive_dir: str, name: str
) -> DataFrame:
    lake = inputs.build_lake_with_silver(spark, archive_dir)
    layers.build_report(lake, name)
    return lake.gold(name).read()
