"""Streaming deduplication of trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from faremill.columns import quoted, get_record_columns
from faremill.operators.joins import broadcast_if_small, join_null_safe
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.parquet import FileStream, union_with_type_widening
from faremill.sources.scratch import Workspace
from faremill.sources.tables import Table
from faremill.streaming.runner import MicroBatch, process_available_batches

PICKUP_MONTH = "trunc(date(tpep_pickup_datetime), 'month')"
TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
# A month with less than this fraction of a batch is assumed to contain only out-of-period rows.
SPARSE_MONTH_SHARE = 0.02


def stream_distinct(lake: Lakehouse, raw: FileStream) -> Table:
    """Append only the first occurrence of each record, regardless of how late duplicates arrive.

    ``dropDuplicates`` would keep every record in the state store indefinitely, with a key schema
    that cannot evolve. Instead, deduplicate against the output table, partitioned by pickup month.
    """
    table = lake.table("distinct_trips")

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        incoming_df = batch.rows.select(*map(quoted, get_record_columns(batch.rows)))
        dfs = [incoming_df.withColumn("_seen", lit(False))]
        with Workspace() as workspace:
            if table.exists():
                existing_df = _read_dedup_candidates(workspace, table, incoming_df)
                dfs.append(existing_df.withColumn("_seen", lit(True)))
            combined_df = union_with_type_widening(dfs)
            dedup_columns = list(map(quoted, combined_df.drop("_seen").columns))
            new_df = (
                combined_df.groupBy(dedup_columns)
                .agg(F.max("_seen").alias("_seen"))
                .filter("NOT _seen")
            )
            table.append(new_df.drop("_seen"), {"month": PICKUP_MONTH}, batch.receipt)

    process_available_batches(lake, "distinct", raw, write_batch)
    return table


def _read_dedup_candidates(
    workspace: Workspace, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read the existing records that the incoming rows could duplicate.

    Duplicates have identical timestamps, so only the batch's month partitions are read. Every file
    has a few out-of-period rows across many older months; those partitions are semi-joined on
    timestamps at scan time to avoid shuffling the full history for each batch.
    """
    month = expr(PICKUP_MONTH)
    counts_by_month = dict(incoming_df.groupBy(month).count().collect())
    sparse_threshold = SPARSE_MONTH_SHARE * sum(counts_by_month.values())
    sparse_months = [
        month_start
        for month_start, count in counts_by_month.items()
        if month_start and count < sparse_threshold
    ]
    sparse_df = incoming_df.filter(month.isin(sparse_months))
    timestamps_df = broadcast_if_small(
        workspace.store(sparse_df.select(TIMESTAMP_COLUMNS).distinct())
    )
    matched_df = join_null_safe(
        table.read({"month": sparse_months}),
        timestamps_df,
        TIMESTAMP_COLUMNS,
        "left_semi",
    )
    return matched_df.unionByName(
        table.read({"month": counts_by_month.keys() - sparse_months})
    )
