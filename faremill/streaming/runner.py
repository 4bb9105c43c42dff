"""Run streaming queries that write micro-batches to tables idempotently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from faremill.sources.lakehouse import Lakehouse
from faremill.sources.parquet import FileStream
from faremill.sources.tables import Table

# Spark sets this on a streaming query's jobs. The ID is checkpointed, so it survives restarts.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the identifiers needed to write it idempotently.

    Spark replays the last batch after a crash. Passing :attr:`receipt` as a write's ``notes``
    commits the rows and the batch metadata atomically, so a replay can use :meth:`is_new_to` to
    skip tables that were already written.
    """

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def receipt(self) -> dict[str, int | str]:
        """Commit metadata recording that this batch was written to a table."""
        return {"stream": self.stream_id, "batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not been committed to the table.

        Raise ``RuntimeError`` if another job wrote the table, to avoid ingesting files twice.
        """
        version = table.current()
        if not version.number:
            return True
        if version.notes.get("stream") != self.stream_id:
            raise RuntimeError(
                f"{table.path} holds rows that this stream did not write"
            )
        return version.notes["batch"] < self.number


def process_available_batches(
    lake: Lakehouse,
    job_name: str,
    stream: FileStream,
    write_batch: Callable[[MicroBatch], None],
) -> None:
    """Call ``write_batch`` on each micro-batch the job has not yet processed, then stop."""

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        if paths := sorted(row.path for row in paths_df.collect()):
            stream_id = lake.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
            write_batch(MicroBatch(stream.read(paths), batch_id, stream_id))

    query = (
        stream.paths.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", lake.progress(job_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
