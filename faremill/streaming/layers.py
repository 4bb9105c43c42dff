"""Streaming updates to the lakehouse layers. Each job consumes raw rows with ``_source_file``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faremill.operators import cleaning, reports
from faremill.plans import layers
from faremill.plans.updates import upsert_deliveries
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.parquet import FileStream
from faremill.sources.tables import Table
from faremill.streaming.runner import MicroBatch, process_available_batches


def stream_bronze(lake: Lakehouse, raw: FileStream) -> Table:
    """Append new raw rows to Bronze, evolving its schema when a later run adds columns."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.bronze):
            partition_spec = (
                layers.PARTITION_BY_FILE if lake.settings.incremental else None
            )
            lake.bronze.append(
                layers.with_load_time(batch.rows), partition_spec, batch.receipt
            )

    process_available_batches(lake, "bronze", raw, write_batch)
    return lake.bronze


def stream_silver(lake: Lakehouse, raw: FileStream, zones: DataFrame) -> Table:
    """Append valid rows to Silver and quarantine invalid rows with the rules they failed."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.silver):
            trips_df = cleaning.silver_trips(batch.rows, zones, lake.settings)
            lake.silver.append(trips_df, notes=batch.receipt)
        if batch.is_new_to(lake.quarantine):
            lake.quarantine.append(
                cleaning.get_rejected_rows(batch.rows), notes=batch.receipt
            )

    process_available_batches(lake, "silver", raw, write_batch)
    return lake.silver


def stream_gold(lake: Lakehouse, raw: FileStream, zones: DataFrame) -> Table:
    """Merge each micro-batch into the running totals and rebuild the four reports from them.

    The totals cover every route, so one outside the top N can enter it later. Their size is bounded
    by the zone lookup, so no watermark is needed and late-arriving trips are always counted.
    """

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.totals):
            totals_df = reports.aggregate_report_totals(
                cleaning.silver_trips(batch.rows, zones, lake.settings)
            )
            if lake.totals.exists():
                totals_df = reports.merge_totals(
                    totals_df.unionByName(lake.totals.read())
                )
            lake.totals.replace(totals_df, notes=batch.receipt)
        layers.write_reports(lake, lake.totals.read(), reports.REPORTS)

    process_available_batches(lake, "gold", raw, write_batch)
    return lake.totals


def stream_deliveries(lake: Lakehouse, deliveries: FileStream) -> Table:
    """Upsert the latest delivery of each monthly file, handling out-of-order and partial arrivals."""
    table = lake.table("current_deliveries")

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            upsert_deliveries(
                table, batch.rows, lake.settings, partial=True, notes=batch.receipt
            )

    process_available_batches(lake, "deliveries", deliveries, write_batch)
    return table
