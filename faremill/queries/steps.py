"""Individual refresh steps, each run over the full archive, for debugging reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from faremill.columns import ERA, INGESTED_AT, SOURCE_FILE
from faremill.functions.numbers import round_binary, format_signed_percent, tally_mean
from faremill.operators import checks, cleaning, dashboard, impact, ranks, reports
from faremill.plans import layers
from faremill.queries import inputs
from faremill.session import create_small_df
from faremill.settings import DEFAULTS
from faremill.sources import views
from faremill.sources.raw import TripArchive


def raw_file_scan(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all raw files into one DataFrame with the columns of every schema version."""
    return inputs.raw(spark, archive_dir)


def bronze_lineage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count raw rows by their lineage columns: source file and ingestion time."""
    lineage_df = layers.with_load_time(inputs.raw(spark, archive_dir))
    return lineage_df.groupBy(SOURCE_FILE, INGESTED_AT).agg(
        count("*").alias("row_count")
    )


def silver_validity_filter(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the raw rows that pass all seven cleaning rules, keeping the raw column names."""
    return cleaning.valid_rows(inputs.raw(spark, archive_dir))


def silver_projection(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Select and rename the columns retained in Silver, without filtering invalid rows."""
    return cleaning.standardize_columns(
        cleaning.with_duration(inputs.raw(spark, archive_dir))
    )


def fee_default(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by source file and fee, with missing fees defaulted to 0."""
    return _count_trips_by(
        inputs.load_cleaned_trips(spark, archive_dir), SOURCE_FILE, cleaning.FEE_COLUMN
    )


def trip_duration(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count raw rows by duration in minutes, including negative and null durations."""
    return _count_trips_by(
        cleaning.with_duration(inputs.raw(spark, archive_dir)), "trip_duration_min"
    )


def pickup_hour(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by pickup hour of day."""
    return _count_trips_by(inputs.load_cleaned_trips(spark, archive_dir), "pickup_hour")


def pickup_day_of_week(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by pickup day of week."""
    return _count_trips_by(
        inputs.load_cleaned_trips(spark, archive_dir), "pickup_day_of_week"
    )


def pickup_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by pickup month, including those dated outside their source file's month."""
    return _count_trips_by(
        inputs.load_cleaned_trips(spark, archive_dir), "pickup_month"
    )


def congestion_era(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by source file and era; a file can contain trips from both eras."""
    return _count_trips_by(
        inputs.load_cleaned_trips(spark, archive_dir), SOURCE_FILE, ERA
    )


def pickup_zone_join(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by pickup location and join the zone and borough from the lookup."""
    return _resolve_locations(spark, archive_dir, "pickup")


def dropoff_zone_join(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips by dropoff location and join the zone and borough from the lookup."""
    return _resolve_locations(spark, archive_dir, "dropoff")


def gold_scope_filters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row with the number of trips matching each report's scope filter."""
    return inputs.silver(spark, archive_dir).agg(
        *(
            count_if(spec.scope(DEFAULTS)).alias(name)
            for name, spec in reports.REPORTS.items()
        )
    )


def metric_rounding(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each average in the impact report by era, before and after rounding."""
    totals_df = reports.aggregate_report_totals(inputs.silver(spark, archive_dir))
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            tally_mean(measure.amount).alias("unrounded"),
            round_binary(tally_mean(measure.amount), measure.places).alias("rounded"),
        )
        for name, measure in reports.REPORTS[reports.IMPACT_REPORT].measures.items()
    ]
    grouped_by_era = totals_df.filter(reports.in_fee_borough()).groupBy(ERA)
    return grouped_by_era.agg(array(metric_structs).alias("figures")).select(
        ERA, inline("figures")
    )


def pct_change(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the percent change in trips per pickup zone, as a number and as dashboard text."""
    zones_df = impact.compare_eras_by_zone(inputs.silver(spark, archive_dir))
    change_text = format_signed_percent(
        round_binary(zones_df.trips_pct_change, 1)
    ).alias("change_text")
    return zones_df.select(
        "pickup_borough", "pickup_zone", "trips_pct_change", change_text
    )


def ordered_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the revenue report in display order, with row numbers."""
    revenue_df = reports.report(
        reports.REVENUE_REPORT, inputs.silver(spark, archive_dir)
    )
    return dashboard.format_for_display(reports.REVENUE_REPORT, revenue_df)


def top_k(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top 20 pickup zones by trip count."""
    zone_counts_df = _count_trips_by(inputs.silver(spark, archive_dir), "pickup_zone")
    return ranks.top_k(zone_counts_df, "trips", ["pickup_zone"], DEFAULTS.top_routes)


def routes_display(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top routes report with the dashboard's column headers."""
    routes_df = reports.report(reports.ROUTES_REPORT, inputs.silver(spark, archive_dir))
    return dashboard.format_for_display(reports.ROUTES_REPORT, routes_df).drop("row_no")


def gold_snapshot_scan(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the published hourly demand snapshot by name and sort it."""
    snapshot_df = inputs.build_lake_with_snapshots(spark, archive_dir).snapshots.read(
        reports.DEMAND_REPORT
    )
    return dashboard.sort_report(reports.DEMAND_REPORT, snapshot_df)


def scalar_query(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the maximum trip distance in the Silver table using a scalar SQL query."""
    view_session = views.create_session_with_views(
        spark, trips=inputs.build_lake_with_silver(spark, archive_dir).silver
    )
    max_distance = views.query_scalar(
        view_session, "SELECT max(trip_distance) FROM trips"
    )
    return create_small_df(spark, [(max_distance,)], "longest_trip_miles double")


def table_columns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the Silver table's columns in schema order, with their non-null counts."""
    table = inputs.build_lake_with_silver(spark, archive_dir).silver
    structs_sql = ", ".join(
        f"named_struct('column_no', {position}, 'column_name', '{name}', 'filled', count({name}))"
        for position, name in enumerate(views.column_names(table), start=1)
    )
    return (
        table.read()
        .selectExpr(f"array({structs_sql}) AS columns")
        .select(inline("columns"))
    )


def row_count(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the cleaned trips."""
    return checks.row_count(inputs.load_cleaned_trips(spark, archive_dir))


def distinct_count(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the exact distinct count of pickup zones."""
    return checks.distinct_count(inputs.silver(spark, archive_dir), "pickup_zone")


def violation_count(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count trips with a null dropoff borough, which the standard checks do not cover."""
    null_borough_count = checks.count_violations("dropoff_borough IS NULL")
    return inputs.silver(spark, archive_dir).agg(null_borough_count.alias("bad_rows"))


def _count_trips_by(trips_df: DataFrame, *keys: str) -> DataFrame:
    return trips_df.groupBy(*keys).agg(count("*").alias("trips"))


def _resolve_locations(
    spark: SparkSession, archive_dir: str, location_type: str
) -> DataFrame:
    location_counts_df = _count_trips_by(
        inputs.load_cleaned_trips(spark, archive_dir), f"{location_type}_location_id"
    )
    return cleaning.with_zones(
        location_counts_df, TripArchive(spark, archive_dir).zones(), [location_type]
    )
