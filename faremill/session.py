"""SparkSession setup and utilities."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; none of these settings affect results.
SPARK_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of Parquet holds about 50,000 trips, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Sketches for a few hundred locations fit in memory; by default, Spark falls back to
    # sort-based aggregation above 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Cache generated code across jobs and share it with the cloned sessions used for streaming.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}
_defaults_lock = Lock()


def start_session(
    app_name: str = "faremill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with :data:`SPARK_TUNING_CONF` and any overrides.

    Master, memory and partition settings are left to ``spark-submit``.
    """
    conf = {**SPARK_TUNING_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    is_compatible: Callable[[str, str], bool] = lambda key, value: True,
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are unset in the session.

    Existing values are also overridden if ``is_compatible`` returns false for them. Overrides are
    reference-counted, so each key is restored when the last thread using it exits the context.
    """
    with _defaults_lock:
        current_conf = {key: spark.conf.get(key, None) for key in defaults}
        applied_keys = [
            key
            for key, value in current_conf.items()
            if _default_ref_counts[spark, key]
            or value is None
            or not is_compatible(key, value)
        ]
        for key in applied_keys:
            _original_conf_values.setdefault((spark, key), current_conf[key])
            spark.conf.set(key, defaults[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    if (value := _original_conf_values.pop((spark, key))) is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. run results) without using a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item in a thread pool, so that short jobs do not queue up."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
