"""Ad-hoc SQL over stored tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from faremill.sources.tables import Table


def create_session_with_views(spark: SparkSession, /, **tables: Table) -> SparkSession:
    """Create a new session with each table registered as a temp view under its keyword name.

    It shares the cluster and config of ``spark`` but not its temp views, so names cannot collide.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    for name, table in tables.items():
        Table(session, table.path).read().createOrReplaceTempView(name)
    return session


def query_scalar(spark: SparkSession, sql: str) -> Any:
    """Return the first column of the query's first row, or ``None`` if the result is empty."""
    row = spark.sql(sql).first()
    return None if row is None else row[0]


def column_names(table: Table) -> list[str]:
    """Return a table's column names in schema order."""
    return table.read().columns
