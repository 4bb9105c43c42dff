"""Readers for the zone lookup, which maps location IDs to boroughs and zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

from faremill.sources import files

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_ZONE_LINE_PATTERN = rf'\A("[0-9]{{1,18}}"|[0-9]{{1,18}}),{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z'


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV file with ``LocationID``, ``Borough`` and ``Zone`` headers.

    Other columns pass through as strings. Rows without a numeric ID cannot join to any trip and are
    dropped; duplicate IDs are kept.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no zone lookup at {path}")
    lookup_df = spark.read.csv(
        files.literal(path), header=True, escape='"', multiLine=True
    )
    return (
        lookup_df.withColumnsRenamed({"Borough": "borough", "Zone": "zone_name"})
        .withColumn("locationid", col("LocationID").try_cast("bigint"))
        .filter("locationid IS NOT NULL")
    )


def parse_zone_lines(lines_df: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Parse the zone lookup from manually edited CSV lines of ID, borough, zone and service zone.

    Spark's CSV reader pads short lines and truncates long ones. This parser requires exactly four
    fields and a numeric ID, so headers, blank lines and malformed lines are dropped.
    Empty fields become null, all other text is preserved exactly, and duplicate IDs are kept.
    """

    def extract_field(group_index: int) -> Column:
        raw_value = regexp_extract(text_column, _ZONE_LINE_PATTERN, group_index)
        unquoted_value = regexp_replace(raw_value, r'\A"|"\z', "")
        return nullif(replace(unquoted_value, lit('""'), lit('"')), lit(""))

    return lines_df.filter(col(text_column).rlike(_ZONE_LINE_PATTERN)).select(
        extract_field(1).cast("bigint").alias("locationid"),
        extract_field(2).alias("borough"),
        extract_field(3).alias("zone_name"),
        extract_field(4).alias("service_zone"),
    )
