"""Column names and helpers shared across layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
DELIVERED_AT = "delivered_at"
ERA = "congestion_era"
ERAS = ("before", "after")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
TRIP_METRICS = ("fare_amount", "trip_distance", "trip_duration_min")
CARD_PAYMENT = 1

# Ingestion metadata, as opposed to data recorded by the meter.
LINEAGE_COLUMNS = (SOURCE_FILE, INGESTED_AT, DELIVERED_AT, "correction_note")


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def get_record_columns(raw_df: DataFrame) -> list[str]:
    """Return all non-lineage columns of a meter record, including any outside the known schema."""
    return [name for name in raw_df.columns if name not in LINEAGE_COLUMNS]


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether a column exists, ignoring case because casing varies across raw files."""
    return name.lower() in (column.lower() for column in df.columns)
