"""Streaming jobs that incrementally aggregate hourly demand and data quality metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, expr, last_day, to_date

from faremill.columns import SOURCE_FILE
from faremill.functions.clock import hour_start
from faremill.functions.file_names import file_month
from faremill.operators import cleaning, deliveries
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.parquet import FileStream
from faremill.sources.scratch import Workspace
from faremill.sources.tables import Table
from faremill.streaming.runner import MicroBatch, process_available_batches

log = logging.getLogger(__name__)

OUT_OF_MONTH_TRIPS = "stray_trips"
PARTITION_BY_MONTH = {"month": "trunc(date(window_start), 'month')"}


def stream_hourly_demand(
    lake: Lakehouse, raw: FileStream, grace_days: int = 1
) -> Table:
    """Incrementally aggregate trip counts and revenue by pickup location and hour.

    Trips dated more than ``grace_days`` outside their file's month are routed to ``stray_trips``.
    This rule replaces a watermark, which would drop an entire file that arrives out of order.
    Running totals are stored in the table, and each batch overwrites only the affected partitions.
    """
    hourly_table = lake.table("hourly_demand")
    out_of_month_table = lake.table(OUT_OF_MONTH_TRIPS)
    month = file_month(SOURCE_FILE)
    min_date = date_sub(month, grace_days)
    max_date = date_add(last_day(month), grace_days)
    in_date_range = (
        to_date("pickup_datetime").between(min_date, max_date).eqNullSafe(True)
    )

    def write_batch(batch: MicroBatch) -> None:
        valid_df = cleaning.standardize_columns(cleaning.valid_rows(batch.rows))
        if batch.is_new_to(out_of_month_table):
            out_of_month_table.append(
                valid_df.filter(~in_date_range), notes=batch.receipt
            )
        if batch.is_new_to(hourly_table):
            trips_df = valid_df.filter(in_date_range).select(
                hour_start("pickup_datetime").alias("window_start"),
                "pickup_location_id",
                expr("1L AS trips"),
                col("total_amount").alias("revenue"),
            )
            hourly_df = _sum_by_hour(trips_df)
            partitions = None
            with Workspace() as workspace:
                if hourly_table.exists():
                    hourly_df = workspace.store(hourly_df)
                    partitions = hourly_table.folders_for(hourly_df)
                    hourly_df = _sum_by_hour(
                        hourly_df.unionByName(hourly_table.read(partitions))
                    )
                hourly_table.append(
                    hourly_df, PARTITION_BY_MONTH, batch.receipt, partitions
                )

    process_available_batches(lake, "hourly_demand", raw, write_batch)
    return hourly_table


def _sum_by_hour(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("trips", "revenue"))
    return df.groupBy("window_start", "pickup_location_id").agg(*sums)


def stream_quality(lake: Lakehouse, raw: FileStream, zones: DataFrame) -> Table:
    """Track removed and unmatched row rates per file and vendor, along with a ``status``.

    Each batch merges its counts into the stored totals. The status reflects all rows processed
    so far, so an ``alarm`` can clear.
    """
    table = lake.table("quality_status")
    group_keys = ["source_file", "vendorid"]
    resolved_locations = deliveries.get_resolved_locations(zones)

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        batch_df = batch.rows.withColumnRenamed(SOURCE_FILE, "source_file")
        counts_df = deliveries.compute_cleaning_counts(
            batch_df, resolved_locations, group_keys
        )
        if table.exists():
            counts_df = deliveries.merge_cleaning_counts(
                counts_df, table.read(), group_keys
            )
        status = deliveries.quality_status(lake.settings, "alarm", "ok").alias("status")
        table.replace(
            deliveries.with_cleaning_rates(counts_df).select("*", status),
            notes=batch.receipt,
        )
        if alarm_count := table.read().filter("status = 'alarm'").count():
            log.warning(
                "cleaning removes too much for %d pairs of file and vendor", alarm_count
            )

    process_available_batches(lake, "quality", raw, write_batch)
    return table
