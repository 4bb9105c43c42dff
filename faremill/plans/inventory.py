"""Inventory of the tables currently stored under a data root."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from faremill.operators.reports import REPORTS
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.tables import Table


def get_layer_tables(lake: Lakehouse) -> dict[str, Table]:
    """Return the existing Bronze, Silver and Gold report tables, keyed by name."""
    tables = {
        "bronze": lake.bronze,
        "silver": lake.silver,
        **{n: lake.gold(n) for n in REPORTS},
    }
    return {name: table for name, table in tables.items() if table.exists()}


def get_table_stats(lake: Lakehouse, names: Iterable[str] | None = None) -> DataFrame:
    """Return each stored table's ``row_count``, ``version`` and, for reports, total ``trips``."""
    tables = get_layer_tables(lake)
    if not tables:
        raise FileNotFoundError(f"no layer is stored under {lake.root}")

    def compute_stats(name: str) -> DataFrame:
        trips_expr = "coalesce(sum(trips), 0)" if name in REPORTS else "bigint(NULL)"
        return (
            tables[name]
            .read()
            .selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"{trips_expr} AS trips",
                f"{tables[name].current().number} AS version",
            )
        )

    return reduce(DataFrame.union, map(compute_stats, names or tables))
