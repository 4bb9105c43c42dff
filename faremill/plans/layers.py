"""Rebuild each layer from its upstream layer. Data quality checks are left to ``refresh``."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from faremill.columns import INGESTED_AT, SOURCE_FILE, quoted
from faremill.functions.clock import utc_now, timestamp_ntz_literal
from faremill.operators import cleaning, reports
from faremill.operators.reports import REPORTS
from faremill.session import run_concurrently
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.tables import Table

log = logging.getLogger(__name__)

PARTITION_BY_FILE = {"file": SOURCE_FILE}
PARTITION_BY_MONTH_AND_FILE = {"month": "date(pickup_month)", **PARTITION_BY_FILE}
# Metadata key for the upstream version that a table was built from.
BUILT_FROM = "built_from"


def with_load_time(raw: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Insert ``_ingested_at`` before ``_source_file``, defaulting to now in whole UTC seconds."""
    timestamp = utc_now() if ingested_at is None else timestamp_ntz_literal(ingested_at)
    columns = [raw[quoted(name)] for name in raw.columns]
    columns.insert(raw.columns.index(SOURCE_FILE), timestamp.alias(INGESTED_AT))
    return raw.select(columns)


def aggregate_totals_by_file(silver: DataFrame) -> DataFrame:
    """Aggregate totals per source file, rebalanced to avoid one file per task in each partition."""
    return reports.aggregate_report_totals(silver, [SOURCE_FILE]).hint(
        "rebalance", SOURCE_FILE
    )


def get_provenance(source: Table) -> dict[str, int]:
    """Return provenance metadata for a table about to be built from ``source``."""
    return {BUILT_FROM: source.current().number}


def ingest_bronze(lake: Lakehouse, raw: DataFrame) -> int:
    """Overwrite Bronze with all raw rows and columns, and return the row count."""
    partition_spec = PARTITION_BY_FILE if lake.settings.incremental else None
    row_count = lake.bronze.replace(with_load_time(raw), partition_spec)
    log.info("bronze holds %d rows", row_count)
    return row_count


def store_silver(
    lake: Lakehouse, silver: DataFrame, notes: dict[str, int] | None = None
) -> int:
    """Overwrite Silver with cleaned trips, partitioned according to the settings.

    Each trip is cleaned once and written by the task that read it. When partitioning by month,
    out-of-month trips produce small files, and only those files are shuffled for compaction.
    """
    if lake.settings.incremental:
        row_count = lake.silver.replace(
            silver, PARTITION_BY_MONTH_AND_FILE, notes, compact=True
        )
    else:
        row_count = lake.silver.replace(silver, notes=notes)
    log.info("silver holds %d rows", row_count)
    return row_count


def build_silver(lake: Lakehouse, zones: DataFrame) -> int:
    """Overwrite Silver with valid, enriched Bronze rows and return the row count."""
    notes = get_provenance(lake.bronze)
    trips = cleaning.silver_trips(lake.bronze.read(), zones, lake.settings)
    return store_silver(lake, trips, notes)


def build_quarantine(lake: Lakehouse, raw: DataFrame) -> int:
    """Overwrite the quarantine table with rejected raw rows and return the row count."""
    row_count = lake.quarantine.replace(cleaning.get_rejected_rows(raw))
    log.info("quarantine holds %d rows", row_count)
    return row_count


def write_gold(
    lake: Lakehouse, silver: DataFrame, notes: dict[str, int] | None = None
) -> dict[str, int]:
    """Overwrite the four reports and the totals used by later incremental updates."""
    if lake.settings.incremental:
        lake.totals.replace(aggregate_totals_by_file(silver), PARTITION_BY_FILE, notes)
    else:
        lake.totals.replace(reports.aggregate_report_totals(silver), notes=notes)
    return write_reports(lake, lake.totals.read(), REPORTS, notes)


def build_gold(lake: Lakehouse) -> dict[str, int]:
    """Rebuild the four reports from the Silver table and return their row counts."""
    notes = get_provenance(lake.silver)
    return write_gold(lake, lake.silver.read(), notes)


def build_report(lake: Lakehouse, name: str) -> int:
    """Rebuild a single report, reading only the Silver data it needs."""
    notes = get_provenance(lake.silver)
    totals = REPORTS[name].own_totals(lake.silver.read())
    return write_reports(lake, totals, [name], notes)[name]


def write_reports(
    lake: Lakehouse,
    totals: DataFrame,
    names: Iterable[str],
    notes: dict[str, int] | None = None,
) -> dict[str, int]:
    """Rebuild the named reports from totals, writing each as a single sorted file."""

    def write_report(name: str) -> int:
        spec = REPORTS[name]
        report = (
            spec.build(totals, lake.settings)
            .coalesce(1)
            .sortWithinPartitions(spec.order())
        )
        row_count = lake.gold(name).replace(report, notes=notes)
        log.info("%s holds %d rows", name, row_count)
        return row_count

    return run_concurrently(lake.spark, write_report, names)


def export_gold(lake: Lakehouse) -> dict[str, str]:
    """Publish each stored report as a single Parquet file and return the paths."""
    gold_reports = read_gold_reports(lake)
    return run_concurrently(
        lake.spark,
        lambda name: lake.snapshots.publish(name, gold_reports[name]),
        REPORTS,
    )


def read_gold_reports(lake: Lakehouse) -> dict[str, DataFrame]:
    """Read the four Gold tables, keyed by name."""
    return {name: lake.gold(name).read() for name in REPORTS}


def read_published_reports(lake: Lakehouse) -> dict[str, DataFrame]:
    """Read the four published snapshots, keyed by name. The layer tables need not exist."""
    return run_concurrently(lake.spark, lake.snapshots.read, REPORTS)
