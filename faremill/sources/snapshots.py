"""Report snapshots, each published as a single Parquet file that is readable without Spark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faremill.sources import files


@dataclass(frozen=True)
class SnapshotFolder:
    """A folder of ``<report>.parquet`` files."""

    spark: SparkSession
    path: str

    def file(self, name: str) -> str:
        """Return the snapshot path for the named report."""
        return files.join_path(self.path, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of the named report."""
        if not files.exists(self.spark, self.file(name)):
            raise FileNotFoundError(
                f"no snapshot at {self.file(name)}; export the reports first"
            )
        return self.spark.read.parquet(files.literal(self.file(name)))

    def publish(self, name: str, report_df: DataFrame) -> str:
        """Publish a small report, overwriting its previous snapshot, and return the path."""
        # Stage next to the target because a rename cannot cross file systems.
        staging_root = files.create_temp_folder(
            self.spark, files.join_path(self.path, "_drafts")
        )
        staging_path = files.join_path(staging_root, name)
        report_df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(staging_path)
        (part_file,) = (
            n
            for n in files.list_names(self.spark, staging_path)
            if n.endswith(".parquet")
        )
        files.publish_file(
            self.spark, files.join_path(staging_path, part_file), self.file(name)
        )
        return self.file(name)
