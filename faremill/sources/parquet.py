"""Parquet readers that handle schema drift across files."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from faremill.columns import quoted
from faremill.session import run_concurrently
from faremill.sources import files

# By default, the file source skips files a week older than the newest seen; late files can be older.
MAX_FILE_AGE = "36500d"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"
# Captures the name and isAdjustedToUTC flag of a top-level column in a Parquet schema string.
NANOSECOND_COLUMN_PATTERN = re.compile(
    r"^  \w+ int64 (.+) \(TIMESTAMP\(NANOS,(true|false)\)\)", re.M
)


def build_compatible_scans(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Read the paths in a single scan, or in several if column types conflict.

    Spark has no nanosecond timestamp type, so such columns are truncated to microseconds. They can
    only be read as longs, using a session config that is enabled on the first such file and never
    reset. After that, one footer per path is read to distinguish them from ordinary long columns.
    """
    if spark.conf.get(NANOS_AS_LONG_CONF) != "true":
        try:
            return _build_merged_scans(spark, paths)
        except (Py4JJavaError, PySparkException) as error:
            if "TIMESTAMP(NANOS" not in str(error):
                raise
        spark.conf.set(NANOS_AS_LONG_CONF, "true")
    nanos_columns_by_path = run_concurrently(
        spark, partial(_find_nanosecond_columns, spark), paths
    )
    path_groups = (
        list(group) for _, group in groupby(paths, nanos_columns_by_path.get)
    )
    return [scan for group in path_groups for scan in _build_merged_scans(spark, group)]


def _build_merged_scans(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read the paths with ``mergeSchema``, which runs in parallel but fails on type conflicts.

    Type changes are rare and persist in later files, so bisecting the sorted paths until each group
    merges takes few attempts. A folder with conflicting part files is split the same way.
    """
    try:
        scan = spark.read.option("mergeSchema", True).parquet(
            *map(files.literal, paths)
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        if (
            len(paths) == 1
            and len(paths := list(files.iter_data_files(spark, paths[0]))) == 1
        ):
            raise
        midpoint = len(paths) // 2
        return _build_merged_scans(spark, paths[:midpoint]) + _build_merged_scans(
            spark, paths[midpoint:]
        )
    if spark.conf.get(NANOS_AS_LONG_CONF) == "true":
        for name, is_utc_adjusted in _find_nanosecond_columns(spark, paths[0]).items():
            scan = scan.withColumn(
                name, _from_nanoseconds(quoted(name), is_utc_adjusted)
            )
    return [scan]


def _find_nanosecond_columns(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each nanosecond timestamp column in the path's first file to its isAdjustedToUTC flag."""
    first_file = next(files.iter_data_files(spark, path), None)
    matches = (
        NANOSECOND_COLUMN_PATTERN.findall(files.read_parquet_schema(spark, first_file))
        if first_file
        else []
    )
    return {name: utc_flag == "true" for name, utc_flag in matches}


def _from_nanoseconds(nanos_expr: str, is_utc_adjusted: bool) -> Column:
    micros_expr = f"({nanos_expr} DIV 1000 - int({nanos_expr} % 1000 < 0))"
    ntz_expr = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {micros_expr}"
    return expr(f"timestamp_micros({micros_expr})" if is_utc_adjusted else ntz_expr)


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with nulls.

    String is treated as the widest type; otherwise Spark would cast it and fail on non-numeric text.
    """
    if len(dfs) == 1:
        return dfs[0]
    string_columns = {
        name.lower() for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def widen_to_string(df: DataFrame) -> DataFrame:
        columns_to_cast = [
            name
            for name, dtype in df.dtypes
            if dtype != "string" and name.lower() in string_columns
        ]
        casts = {name: col(quoted(name)).cast("string") for name in columns_to_cast}
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(widen_to_string, dfs),
    )


@dataclass(frozen=True)
class FileStream:
    """A stream of Parquet file ``paths`` with a ``read`` function that loads each micro-batch.

    Streaming rows directly requires one schema for all files. Streaming paths lets each micro-batch
    use the batch reader, with its own schema and with predicate pushdown.
    """

    paths: DataFrame
    read: Callable[[Sequence[str]], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FileStream:
        """Return a stream that applies ``func`` to each micro-batch DataFrame."""
        return FileStream(self.paths, lambda paths: func(self.read(paths)))


def stream_files(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    files_per_batch: int | None = None,
    transform_scan: Callable[[DataFrame], DataFrame] = lambda scan: scan,
) -> FileStream:
    """Stream the named files or subfolders. ``transform_scan`` can still access ``_metadata``."""

    def read_batch(paths: Sequence[str]) -> DataFrame:
        return union_with_type_widening(
            [transform_scan(scan) for scan in build_compatible_scans(spark, paths)]
        )

    glob_alternatives = ",".join(
        files.literal(name).replace(",", r"\,") for name in names
    )
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(
        files.join_path(files.literal(folder), "{" + glob_alternatives + "}")
    )
    return FileStream(files_df.select("path"), read_batch)
