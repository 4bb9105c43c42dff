"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from faremill.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; only a local master may leave it out and use a temporary folder."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.create_temp_folder(spark, shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are kept until the application exits.

    This truncates lineage like ``checkpoint()``, but the data is columnar and the optimizer sees its
    actual size instead of an estimate that compounds with each loop iteration.
    """
    return Workspace().store(rows)


def materialize_with_metric(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    return Workspace().store_measured(rows, measure)


class Workspace:
    """Context manager that materializes a job's intermediate results and deletes them on exit.

    It can only delete folders that it created.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to a scratch folder and return the materialized result."""
        spark = rows.sparkSession
        folder = create_scratch_folder(spark)
        path = files.join_path(folder, "rows")
        rows.write.parquet(path)
        materialized_df = spark.read.schema(rows.schema).parquet(files.literal(path))
        self._folders[materialized_df] = folder
        return materialized_df

    def store_measured(self, rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also return an aggregate metric observed during the write."""
        observation = Observation()
        materialized_df = self.store(rows.observe(observation, measure.alias("value")))
        return materialized_df, observation.get["value"]

    def release(self, *dfs: DataFrame) -> None:
        """Delete materialized results that are no longer needed, such as a previous iteration's."""
        for df in dfs:
            files.remove_temp_folder(df.sparkSession, self._folders.pop(df))

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a materialized DataFrame from cleanup so the job's result can still read it."""
        del self._folders[df]
        return df
