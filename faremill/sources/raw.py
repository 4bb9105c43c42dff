"""Raw trip sources: a landing folder of monthly files, or an archive that consolidates them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    struct,
    substring_index,
    url_decode,
    when,
)

from faremill.columns import DELIVERED_AT, LINEAGE_COLUMNS, SOURCE_FILE, quoted
from faremill.functions.file_names import FILE_SUFFIX
from faremill.session import run_concurrently, create_small_df
from faremill.settings import DEFAULTS
from faremill.sources import files
from faremill.sources.parquet import (
    FileStream,
    build_compatible_scans,
    stream_files,
    union_with_type_widening,
)
from faremill.sources.scratch import materialize
from faremill.sources.zones import parse_zone_lines, read_zone_csv

ZONE_FILE = "taxi_zone_lookup.csv"
DISTRICT_FILE = "district_zones.parquet"
ZONE_SCHEMA = "locationid bigint, borough string, zone_name string, service_zone string"
FILE_COLUMNS_TYPE = "array<struct<column_name: string, data_type: string>>"


class TripSource(Protocol):
    """The source interface required by a refresh."""

    def trips(self) -> DataFrame:
        """Return all raw rows and columns, with the source file name in ``_source_file``."""

    def zones(self) -> DataFrame:
        """Return the zone lookup with ``locationid``, ``borough`` and ``zone_name`` columns."""

    def names(self) -> list[str]:
        """List the standalone monthly files in the source, including empty ones."""


@dataclass(frozen=True)
class LandingFolder:
    """A folder of ``<prefix>*.parquet`` files and the zone CSV.

    Each month may be a single file or a folder of part files under the same name.
    """

    spark: SparkSession
    path: str
    prefix: str = DEFAULTS.file_prefix

    def names(self) -> list[str]:
        """Return the sorted monthly file names. Raises ``FileNotFoundError`` if there are none."""
        all_names = files.list_names(self.spark, self.path)
        names = [
            n
            for n in all_names
            if n.startswith(self.prefix) and n.endswith(FILE_SUFFIX)
        ]
        if not names:
            raise FileNotFoundError(
                f"{self.path} holds no {self.prefix}*{FILE_SUFFIX} file"
            )
        return names

    def trips(self) -> DataFrame:
        return union_with_type_widening([self._named(scan) for scan in self._scans()])

    def deliveries(self) -> DataFrame:
        """Return :meth:`trips` with each file's UTC modification time in ``delivered_at``."""
        modified_at_expr = "convert_timezone('UTC', _metadata.file_modification_time)"
        trips_df = union_with_type_widening(
            [
                self._named(scan).withColumn(DELIVERED_AT, expr(modified_at_expr))
                for scan in self._scans()
            ]
        )
        # A folder of part files is a single delivery, so use the latest part's modification time.
        delivery_times_df = trips_df.groupBy(SOURCE_FILE).agg(
            F.max(DELIVERED_AT).alias(DELIVERED_AT)
        )
        return trips_df.drop(DELIVERED_AT).join(
            materialize(delivery_times_df), SOURCE_FILE
        )

    def zones(self) -> DataFrame:
        return read_zone_csv(self.spark, files.join_path(self.path, ZONE_FILE))

    def district(self) -> DataFrame | None:
        """Read the toll district's published ``locationid`` list, or return ``None`` if missing."""
        return _read_optional_table(
            self.spark, files.join_path(self.path, DISTRICT_FILE)
        )

    def listing(self) -> DataFrame:
        """Return :meth:`names` as a DataFrame with a ``_source_file`` column."""
        return create_small_df(
            self.spark, [(name,) for name in self.names()], f"{SOURCE_FILE} string"
        )

    def file_schemas(self) -> DataFrame:
        """Return one row per file, with its footer's column names and types in ``columns``."""

        def read_dtypes(name: str) -> list[tuple[str, str]]:
            scans = build_compatible_scans(
                self.spark, [files.join_path(self.path, name)]
            )
            return union_with_type_widening(scans).dtypes

        dtypes_by_file = run_concurrently(self.spark, read_dtypes, self.names())
        schema = f"source_file string, columns {FILE_COLUMNS_TYPE}"
        return create_small_df(self.spark, dtypes_by_file.items(), schema)

    def stream(self, files_per_batch: int | None = None) -> FileStream:
        """Return :meth:`trips` as a stream over the files currently in the landing folder."""
        return stream_files(
            self.spark, self.path, self.names(), files_per_batch, self._named
        )

    def _scans(self) -> list[DataFrame]:
        return build_compatible_scans(
            self.spark, [files.join_path(self.path, n) for n in self.names()]
        )

    def _named(self, scan: DataFrame) -> DataFrame:
        folder = files.join_path(files.encoded_path(self.spark, self.path), "")
        name = substring_index(
            substring_index("_metadata.file_path", folder, -1), "/", 1
        )
        # url_decode assumes form encoding, where "+" is a space; in a path it is a literal plus.
        decoded_name = url_decode(F.replace(name, lit("+"), lit("%2B")))
        return scan.withColumn(
            SOURCE_FILE, when(name.contains("%"), decoded_name).otherwise(name)
        )


@dataclass(frozen=True)
class TripArchive:
    """A folder of ``<table>.parquet`` datasets that consolidate the monthly files by year.

    The ``source_file`` column identifies each trip's original file. The archive also contains
    ``zones``, the revised lookup ``zone_lines``, the late-arriving ``trip_deliveries``, the landing
    folder listing ``raw_files`` and, optionally, ``district_zones``.
    """

    spark: SparkSession
    path: str
    trip_tables: tuple[str, ...] = ("trips_2024", "trips_2025")

    def only(self, *trip_tables: str) -> TripArchive:
        """Return a copy of this source that reads only the given trip tables."""
        return replace(self, trip_tables=trip_tables)

    def with_prior_year(self) -> TripArchive:
        """Return a copy of this source that also reads the prior year's trips."""
        return self.only("trips_prior", *self.trip_tables)

    def trips(self) -> DataFrame:
        scans = build_compatible_scans(
            self.spark, [self._locate(name) for name in self.trip_tables]
        )
        return _move_lineage_columns_last(union_with_type_widening(scans))

    def zones(self) -> DataFrame:
        return self.spark.read.schema(ZONE_SCHEMA).parquet(
            files.literal(self._locate("zones"))
        )

    def names(self) -> list[str]:
        """Return an empty list, since archived files are identified only by ``source_file``."""
        return []

    def file_schemas(self) -> DataFrame:
        """Return one row per table and source file, with the table's schema in ``columns``."""

        def describe_table(name: str) -> DataFrame:
            df = self._table(name)
            columns = [
                struct(*map(lit, name_and_type))
                for name_and_type in df.drop("source_file").dtypes
            ]
            source_files_df = df.select("source_file").distinct()
            return source_files_df.select(
                lit(name).alias("table_name"),
                "source_file",
                array(columns).cast(FILE_COLUMNS_TYPE).alias("columns"),
            )

        return union_with_type_widening(
            [describe_table(name) for name in self.trip_tables]
        )

    def stream(self, files_per_batch: int | None = None) -> FileStream:
        """Return :meth:`trips` as a stream."""
        names = [name + FILE_SUFFIX for name in self.trip_tables]
        return stream_files(self.spark, self.path, names, files_per_batch).transform(
            _move_lineage_columns_last
        )

    def deliveries(self) -> DataFrame:
        """Read raw rows from late and redelivered files, with arrival times in ``delivered_at``."""
        return self.only("trip_deliveries").trips()

    def revised_zones(self) -> DataFrame:
        """Read the manually revised version of the zone lookup."""
        return parse_zone_lines(self._table("zone_lines"))

    def district(self) -> DataFrame | None:
        """Read the toll district's published ``locationid`` list, or return ``None`` if missing."""
        return _read_optional_table(
            self.spark, files.join_path(self.path, DISTRICT_FILE)
        )

    def listing(self) -> DataFrame:
        """Return all file names in the landing folder, including unexpected and empty files."""
        return self._table("raw_files").select(col("file_name").alias(SOURCE_FILE))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.literal(self._locate(name)))

    def _locate(self, name: str) -> str:
        path = files.join_path(self.path, name + FILE_SUFFIX)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"{self.path} holds no {name}{FILE_SUFFIX}")
        return path


def _read_optional_table(spark: SparkSession, path: str) -> DataFrame | None:
    return (
        spark.read.parquet(files.literal(path)) if files.exists(spark, path) else None
    )


def _move_lineage_columns_last(table: DataFrame) -> DataFrame:
    renamed_df = table.withColumnRenamed("source_file", SOURCE_FILE)
    return renamed_df.selectExpr(
        *map(quoted, sorted(renamed_df.columns, key=LINEAGE_COLUMNS.__contains__))
    )
