"""Table storage: atomic writes, schema evolution and partition overwrites."""

from __future__ import annotations

from contextlib import ExitStack
from itertools import permutations
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException

from faremill.session import default_settings, create_small_df
from faremill.sources import files
from faremill.sources.tables import Table
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a [table]"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="no table is stored"):
        table.read()


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(spark, table):
    assert table.replace(spark.range(3)) == 3
    snapshot_df = table.read()
    assert table.replace(spark.range(1).selectExpr("'x' AS name")) == 1
    assert_same_rows(table.read(), [("x",)])
    assert snapshot_df.count() == 3
    (superseded_dir,) = table.unused_folders()
    assert Path(superseded_dir).is_dir()


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(3))
    df = spark.range(100, numPartitions=4)
    failing_df = df.selectExpr("IF(id < 90, id, raise_error('x')) AS id")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(table, failing_df)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("layout", [None, {"part": "id % 2"}])
def test_empty_table_preserves_schema(spark, table, layout):
    assert table.replace(spark.range(3).filter("id < 0"), layout) == 0
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_appends_evolve_schema_in_any_order(spark, tmp_path):
    batches = [
        create_small_df(spark, [(1, 2**40)], "kind int, riders bigint"),
        create_small_df(spark, [(1.5, 2**40)], "riders double, kind bigint"),
        create_small_df(spark, [(3, 0.75)], "kind bigint, fee double"),
    ]
    for index, ordered_batches in enumerate(list(permutations(batches))[::2]):
        table = Table(spark, str(tmp_path / str(index)))
        for expected_count, batch_df in enumerate(ordered_batches, start=1):
            table.append(batch_df)
            assert len(table.read().collect()) == expected_count
        actual_df = table.read().select("kind", "riders", "fee")
        assert actual_df.dtypes == [
            ("kind", "bigint"),
            ("riders", "double"),
            ("fee", "double"),
        ]
        assert_same_rows(
            actual_df, [(1, 2.0**40, None), (2**40, 1.5, None), (3, None, 0.75)]
        )


def test_append_rejects_incompatible_schema(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(AnalysisException):
        table.append(spark.range(1).selectExpr("array(id) AS id"))
    assert_same_rows(table.read(), [(0,)])


def test_partition_overwrite_and_read_handle_special_characters_and_nulls(spark, table):
    names = ["a", "a/b=c%41 ", "é*", None]
    initial_df = create_small_df(
        spark, [(name, 1) for name in names], "name string, v int"
    )
    table.replace(initial_df, {"key": "name"})
    unchanged_files = table.read({"key": ["a"]}).inputFiles()

    updates_df = create_small_df(
        spark, [(name, 2) for name in names[1:]], "name string, v int"
    )
    table.append(updates_df, instead_of=table.folders_for(updates_df))
    assert_same_rows(table.read(), [("a", 1), *((name, 2) for name in names[1:])])
    assert table.read({"key": ["a"]}).inputFiles() == unchanged_files
    assert table.read({"key": []}).isEmpty()
    replaced_partitions = [
        Path(partition_dir).name for partition_dir in table.unused_folders()
    ]
    assert len(replaced_partitions) == 3
    assert "by_key=a" not in replaced_partitions
    assert "by_key=a" in unquote(unchanged_files[0])


def test_task_can_write_more_partitions_than_max_open_writers(spark, table):
    df = spark.range(300, numPartitions=1)
    assert table.replace(df, {"part": "id % 100"}) == 300
    assert_same_rows(table.read(), df)
    assert_same_rows(table.read({"part": [99]}), [(99,), (199,), (299,)])


def test_partitioned_write_restores_session_config(spark, table, configure):
    configure({"spark.sql.files.maxPartitionBytes": "5m"})
    original_conf = spark.conf.getAll
    table.replace(spark.range(3), {"part": "id"})
    assert spark.conf.getAll == original_conf
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(
            spark.range(3).selectExpr("IF(id < 2, id, raise_error('x')) AS id")
        )
    assert spark.conf.getAll == original_conf


def test_defaults_respect_session_config_and_persist_until_last_context_exits(
    spark, configure
):
    configure({"faremill.chosen": "own"})
    defaults = {"faremill.chosen": "default", "faremill.unset": "default"}
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, defaults))
        with default_settings(spark, defaults):
            outer_stack.close()
            assert [spark.conf.get(key, None) for key in defaults] == ["own", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["own", None]


def test_column_can_share_name_with_partition_key(spark, table):
    table.replace(spark.range(2).selectExpr("id", "'raw' AS file"), {"file": "id"})
    assert_same_rows(table.read({"file": [1]}), [(1, "raw")])


def test_partition_overwrite_requires_matching_partition_key(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not laid out by file"):
        table.append(spark.range(1), instead_of={"file": ["a"]})


def test_second_write_of_same_version_file_fails(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.create_text_file(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, path, "second")
    assert files.read_text(spark, path) == "first"
