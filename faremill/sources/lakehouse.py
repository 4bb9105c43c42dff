"""Table and folder locations under a lakehouse data root."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from faremill.settings import DEFAULTS, Settings
from faremill.sources import files
from faremill.sources.raw import LandingFolder
from faremill.sources.scratch import create_scratch_folder
from faremill.sources.snapshots import SnapshotFolder
from faremill.sources.tables import Table


@dataclass(frozen=True)
class Lakehouse:
    """A data root (``raw/``, ``lakehouse/``, ``gold_parquet/``, ``progress/``) and its settings."""

    spark: SparkSession
    root: str
    settings: Settings = DEFAULTS

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: Any) -> Lakehouse:
        """Create an empty lakehouse in shared storage that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark), Settings(**settings))

    def with_settings(self, **overrides: Any) -> Lakehouse:
        """Return a lakehouse with the same root and the given settings overridden."""
        return replace(self, settings=replace(self.settings, **overrides))

    @property
    def landing(self) -> LandingFolder:
        """The landing folder for the monthly files and the zone lookup."""
        return LandingFolder(
            self.spark, files.join_path(self.root, "raw"), self.settings.file_prefix
        )

    @property
    def bronze(self) -> Table:
        """The Bronze table of all raw rows, with lineage columns."""
        return self.table("bronze")

    @property
    def silver(self) -> Table:
        """The Silver table of validated, enriched trips."""
        return self.table("silver")

    @property
    def quarantine(self) -> Table:
        """The table of raw rows rejected during cleaning."""
        return self.table("quarantine")

    @property
    def totals(self) -> Table:
        """The table of unrounded aggregates used to build the reports."""
        return self.table("report_totals")

    @property
    def run_history(self) -> Table:
        """The history of table sizes and data quality metrics for each run."""
        return self.table("run_history")

    @property
    def snapshots(self) -> SnapshotFolder:
        """The folder of published report snapshots."""
        return SnapshotFolder(self.spark, files.join_path(self.root, "gold_parquet"))

    def gold(self, report_name: str) -> Table:
        """Return the Gold table for a report."""
        return self.table(f"gold/{report_name}")

    def table(self, name: str) -> Table:
        """Return the named table under this root."""
        return Table(self.spark, files.join_path(self.root, "lakehouse", name))

    def stored_tables(self) -> dict[str, Table]:
        """Return all existing tables under this root, keyed by name."""
        folder = files.join_path(self.root, "lakehouse")
        report_names = files.list_names(self.spark, files.join_path(folder, "gold"))
        tables = {
            name: self.table(name) for name in files.list_names(self.spark, folder)
        }
        tables |= {name: self.gold(name) for name in report_names}
        return {name: table for name, table in tables.items() if table.exists()}

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return files.join_path(self.root, "progress", job_name)
