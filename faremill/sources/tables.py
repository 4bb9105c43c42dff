"""Versioned Parquet tables with atomic commits, so a failed job cannot corrupt them.

Spark's ``overwrite`` deletes existing data before writing, and renaming a large folder on an object
store copies it. Each write therefore goes to a new folder under ``data/`` and is then committed by
a numbered JSON manifest under ``versions/`` that lists the table's active folders. Files are never
modified or deleted. A table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from faremill.session import default_settings
from faremill.sources import files
from faremill.sources.parquet import union_with_type_widening

# Partition key -> SQL expression for the partition value, such as {"file": "_source_file"}.
PartitionSpec = Mapping[str, str]
# Partition key -> values to match, such as {"file": ["a.parquet", "b.parquet"]}.
PartitionFilter = Mapping[str, Collection]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition folders are named by_<key>=<value> to avoid collisions with data columns like "file".
PARTITION_KEY_PREFIX = "by_"
SMALL_PART_BYTES = 2**20
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# By default, each task sorts all its rows by partition, taking about 20x their size in Parquet.
PARTITIONED_WRITE_SETTINGS = {
    # Keep a writer open per partition so that rows can be written without sorting.
    MAX_WRITERS_CONF: "64",
    # A task that hits the writer limit falls back to sorting its remaining rows, so cap its input.
    MAX_PARTITION_BYTES_CONF: "32m",
}
# Each open writer holds a row group and a page buffer in memory, and neither can spill to disk.
PARQUET_WRITER_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size": 128 * 2**10,
}


@dataclass(frozen=True)
class Version:
    """A table version's manifest: partition spec, folders grouped by schema, and commit metadata."""

    number: int = 0
    layout: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def select(
        self, partition_filter: PartitionFilter, inside: bool
    ) -> dict[str, list[str]]:
        """Return the matching folders by schema, or the non-matching ones if ``inside`` is false."""
        if unknown_keys := set(partition_filter) - set(self.layout):
            raise ValueError(
                f"the table is not laid out by {', '.join(sorted(unknown_keys))}"
            )
        normalized_filter = {
            key: {
                NULL_PARTITION if value in (None, "") else str(value)
                for value in values
            }
            for key, values in partition_filter.items()
        }

        def matches_filter(folder: str) -> bool:
            return all(
                _parse_partition_values(folder)[key] in values
                for key, values in normalized_filter.items()
            )

        return {
            schema: [folder for folder in folders if matches_filter(folder) == inside]
            for schema, folders in self.folders.items()
        }

    def all_folders(self) -> set[str]:
        """Return the data folders across all schemas."""
        return {folder for folders in self.folders.values() for folder in folders}


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at ``path`` with atomic writes."""

    spark: SparkSession
    path: str

    def current(self) -> Version:
        """Return the latest version, or version 0 if the table has no commits."""
        folder = files.join_path(self.path, "versions")
        manifest_names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]
        return (
            self._version(int(manifest_names[-1].removesuffix(".json")))
            if manifest_names
            else Version()
        )

    def changed_since(self, version_number: int | None, key: str) -> list[str] | None:
        """Return the ``key`` values of partitions added, modified or removed since a version.

        Returns ``None`` if the changes are unknown because either version is not partitioned by it.
        """
        previous = self._version(version_number) if version_number else Version()
        current = self.current()
        if key not in previous.layout or key not in current.layout:
            return None
        changed_folders = previous.all_folders() ^ current.all_folders()
        return sorted(
            {_parse_partition_values(folder)[key] for folder in changed_folders}
        )

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self.current().number > 0

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the current version, merging the schemas of its writes and widening types.

        ``partition_filter`` prunes partitions before any of their files are listed.
        """
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        folders_by_schema = (
            version.select(partition_filter, inside=True)
            if partition_filter
            else version.folders
        )
        return union_with_type_widening(
            [
                self._scan(schema, folders)
                for schema, folders in folders_by_schema.items()
            ]
        )

    def folders_for(self, rows: DataFrame) -> PartitionFilter:
        """Return a filter covering the partitions that the rows would be written to."""
        partition_spec = self.current().layout
        partition_rows = rows.selectExpr(*partition_spec.values()).distinct().collect()
        return {
            key: {row[index] for row in partition_rows}
            for index, key in enumerate(partition_spec)
        }

    def replace(
        self,
        rows: DataFrame,
        partition_spec: PartitionSpec | None = None,
        notes: Mapping | None = None,
        compact: bool = False,
    ) -> int:
        """Overwrite the data, schema, partitioning and metadata. Returns the number of rows written.

        With ``compact``, partitions with a small average file size are rewritten into fewer files.
        """
        version_number = self.current().number + 1
        partition_spec = dict(partition_spec or {})
        new_folders, row_count = self._write(rows, partition_spec, compact)
        self._commit(
            Version(
                version_number,
                partition_spec,
                {_nullable_schema_json(rows): new_folders},
                dict(notes or {}),
            )
        )
        return row_count

    def append(
        self,
        rows: DataFrame,
        partition_spec: PartitionSpec | None = None,
        notes: Mapping | None = None,
        instead_of: PartitionFilter | None = None,
        compact: bool = False,
    ) -> int:
        """Append rows, evolving the schema as needed. Returns the number of rows written.

        Partitions matching ``instead_of`` are removed in the same commit. ``partition_spec`` applies
        only if this write creates the table.
        """
        base = self.current()
        if not base.number:
            return self.replace(rows, partition_spec, notes)
        retained_folders = (
            base.select(instead_of, inside=False) if instead_of else base.folders
        )
        schema = _nullable_schema_json(rows)
        if schema not in retained_folders:
            # Fail before writing any data if the column types are incompatible.
            union_with_type_widening(
                [
                    *(
                        self._scan(existing_schema, [])
                        for existing_schema in retained_folders
                    ),
                    rows,
                ]
            )
        new_folders, row_count = self._write(rows, base.layout, compact)
        folders = {
            **retained_folders,
            schema: retained_folders.get(schema, []) + new_folders,
        }
        self._commit(
            Version(
                base.number + 1, base.layout, folders, base.notes | dict(notes or {})
            )
        )
        return row_count

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for a retention job to expire."""
        active_folders = self.current().all_folders()
        parents = {
            str(parent)
            for folder in active_folders
            for parent in PurePosixPath(folder).parents[:-1]
        }
        listed_folders = files.list_names(self.spark, self._data()) + [
            files.join_path(parent, name)
            for parent in sorted(parents)
            for name in files.list_names(self.spark, self._data(parent))
            if "=" in name
        ]
        referenced_folders = active_folders | parents
        return [
            self._data(folder)
            for folder in listed_folders
            if folder not in referenced_folders
        ]

    def _data(self, *names: str) -> str:
        return files.join_path(self.path, "data", *names)

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        struct_type = StructType.fromJson(json.loads(schema))
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in struct_type
            ]
            return self.spark.range(0).select(null_columns)
        paths = [files.literal(self._data(folder)) for folder in folders]
        return self.spark.read.schema(struct_type).parquet(*paths)

    def _write(
        self, rows: DataFrame, partition_spec: PartitionSpec, compact: bool
    ) -> tuple[list[str], int]:
        folders = [files.unique_name("write")]
        observation = Observation()
        observed_df = rows.observe(observation, F.expr("count(*) AS rows"))
        keys = {
            PARTITION_KEY_PREFIX + key: expr for key, expr in partition_spec.items()
        }
        partition_exprs = [f"{expr} AS {key}" for key, expr in keys.items()]
        _write_partitions(
            observed_df.selectExpr("*", *partition_exprs),
            self._data(folders[0]),
            list(keys),
        )
        for key in keys:
            folders = [
                files.join_path(folder, name)
                for folder in folders
                for name in files.list_names(self.spark, self._data(folder))
                if name.startswith(f"{key}=")
            ]
        if compact and (
            fragmented_folders := list(filter(self._is_scattered, folders))
        ):
            fragmented_df = self._scan(
                _nullable_schema_json(rows), fragmented_folders
            ).selectExpr("*", *partition_exprs)
            rebalanced_df = fragmented_df.hint("rebalance", *keys).drop(*keys)
            folders = (
                sorted({*folders} - {*fragmented_folders})
                + self._write(rebalanced_df, partition_spec, False)[0]
            )
        return folders, observation.get["rows"]

    def _is_scattered(self, folder: str) -> bool:
        file_count, total_bytes = files.get_file_count_and_size(
            self.spark, self._data(folder)
        )
        return file_count > 1 and total_bytes < file_count * SMALL_PART_BYTES

    def _version_file(self, version_number: int) -> str:
        return files.join_path(self.path, "versions", f"{version_number:010d}.json")

    def _version(self, version_number: int) -> Version:
        return Version(
            **json.loads(
                files.read_text(self.spark, self._version_file(version_number))
            )
        )

    def _commit(self, version: Version) -> None:
        manifest_json = json.dumps(asdict(version), indent=1)
        files.create_text_file(
            self.spark, self._version_file(version.number), manifest_json
        )


def _write_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    if not keys:
        rows.write.parquet(path)
        return
    parse_bytes = (
        rows.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )

    def limits_sort_size(key: str, value: str) -> bool:
        if key == MAX_WRITERS_CONF:
            return int(value) > 0
        return parse_bytes(value) <= parse_bytes(
            PARTITIONED_WRITE_SETTINGS[MAX_PARTITION_BYTES_CONF]
        )

    with default_settings(
        rows.sparkSession, PARTITIONED_WRITE_SETTINGS, limits_sort_size
    ):
        rows.write.options(**PARQUET_WRITER_OPTIONS).parquet(path, partitionBy=keys)


def _parse_partition_values(folder: str) -> dict[str, str]:
    pairs = (
        segment.removeprefix(PARTITION_KEY_PREFIX).split("=", 1)
        for segment in folder.split("/")[1:]
    )
    return {key: unquote(value) for key, value in pairs}


def _nullable_schema_json(rows: DataFrame) -> str:
    return rows.schema.toNullable().json()
