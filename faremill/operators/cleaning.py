"""Clean and enrich raw trip records. Rows are filtered and projected, never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from faremill.columns import ERA, INGESTED_AT, SOURCE_FILE, has_column
from faremill.functions import clock, validity
from faremill.operators.joins import broadcast_if_small
from faremill.settings import DEFAULTS, Settings

FEE_COLUMN = "cbd_congestion_fee"
TRIP_ENDS = ("pickup", "dropoff")

# Silver column -> (raw column, target type). The cast applies regardless of the source file's type.
COLUMN_MAPPING = {
    "vendor_id": ("vendorid", "bigint"),
    "pickup_datetime": ("tpep_pickup_datetime", "timestamp_ntz"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "timestamp_ntz"),
    "passenger_count": ("passenger_count", "double"),
    "trip_distance": ("trip_distance", "double"),
    "payment_type": ("payment_type", "bigint"),
    "pickup_location_id": ("pulocationid", "bigint"),
    "dropoff_location_id": ("dolocationid", "bigint"),
    "fare_amount": ("fare_amount", "double"),
    "tip_amount": ("tip_amount", "double"),
    "tolls_amount": ("tolls_amount", "double"),
    "total_amount": ("total_amount", "double"),
    "congestion_surcharge": ("congestion_surcharge", "double"),
}


def with_fee_column(raw: DataFrame) -> DataFrame:
    """Add a null fee column if it is missing from the schema."""
    return (
        raw
        if has_column(raw, FEE_COLUMN)
        else raw.withColumn(FEE_COLUMN, lit(None).cast("double"))
    )


def with_duration(raw: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, which the validation rules require."""
    minutes = clock.minute_diff("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return raw.withColumn("trip_duration_min", minutes)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass every rule, with their duration. Does not deduplicate."""
    return with_duration(raw).filter(validity.is_valid())


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and the rules they fail in ``failed_rules``."""
    invalid = with_duration(raw).filter(~validity.is_valid().eqNullSafe(True))
    annotated = invalid.withColumn("failed_rules", validity.failed_rule_names())
    return annotated.drop("trip_duration_min", INGESTED_AT)


def standardize_columns(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Rename and cast raw columns, defaulting the fee to 0. Requires ``trip_duration_min``."""
    return with_fee_column(df).selectExpr(
        *(
            f"CAST({source} AS {dtype}) AS {name}"
            for name, (source, dtype) in COLUMN_MAPPING.items()
        ),
        f"coalesce(double({FEE_COLUMN}), 0D) AS {FEE_COLUMN}",
        SOURCE_FILE,
        "trip_duration_min",
        *extra_cols,
    )


def with_calendar(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add hour, weekday, month and era, derived from the pickup time and not the source file."""
    pickup_col = "pickup_datetime"
    return trips.withColumns(
        {
            "pickup_hour": expr(f"bigint(hour({pickup_col}))"),
            "pickup_day_of_week": clock.weekday_name(pickup_col),
            "pickup_month": clock.month_start(pickup_col),
            ERA: clock.get_era(col(pickup_col), settings.fee_start),
        }
    )


def with_zones(
    trips: DataFrame, zones: DataFrame, trip_ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Add ``<end>_zone`` and ``<end>_borough``, which are null for IDs missing from the lookup.

    A duplicate ID in the lookup duplicates its trips. This is left for the data-quality checks to
    detect, since deduplicating would mean guessing which lookup row is correct.
    """
    lookup = broadcast_if_small(zones.select("locationid", "zone_name", "borough"))
    for end in trip_ends:
        renamed = lookup.toDF("_zone_id", f"{end}_zone", f"{end}_borough")
        trips = trips.join(renamed, expr(f"{end}_location_id = _zone_id"), "left").drop(
            "_zone_id"
        )
    return trips


def clean_trips(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build Silver without zone and borough names, for callers that only need location IDs."""
    return with_calendar(standardize_columns(valid_rows(raw)), settings)


def silver_trips(
    raw: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 24-column Silver table of valid trips."""
    return with_zones(clean_trips(raw, settings), zones)


def unfiltered_trips(
    raw: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all raw rows in the Silver schema, plus a ``broken_rules`` bitmask (0 if valid)."""
    flagged = with_duration(raw).withColumn("broken_rules", validity.failed_rule_mask())
    return with_zones(
        with_calendar(standardize_columns(flagged, ["broken_rules"]), settings), zones
    )
