"""The ten data-quality checks.

All checks of a layer share one aggregate per table, so adding a check adds no scan. A report has
one row per check and metric: ``layer``, ``check_name``, ``check_mode``, ``passed``, ``metric`` and
``metric_value``. The conditions deliberately do not reuse the cleaning rules, so that they can
catch bugs in those rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from faremill.columns import ERA, SOURCE_FILE, has_column
from faremill.functions.file_names import is_monthly_file
from faremill.functions.numbers import share
from faremill.operators.cleaning import FEE_COLUMN
from faremill.settings import DEFAULTS, Settings

BLOCKING = "blocking"
WARNING = "warning"
NON_BLOCKING = "non_blocking"

REPORT_SCHEMA = (
    "layer string, check_name string, check_mode string, passed boolean, "
    "metric string, metric_value double"
)

# Silver columns that the reports group by or aggregate.
REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "fare_amount",
    "total_amount",
    "pickup_hour",
    "congestion_era",
    "cbd_congestion_fee",
)
# Blocking check name -> SQL predicate matching the Silver rows that violate it.
TRIP_VIOLATION_CONDITIONS = {
    "silver_no_negative_fares": "least(fare_amount, total_amount) <= 0",
    "silver_valid_durations": "trip_duration_min NOT BETWEEN 1 AND 1440",
    "silver_values_in_range": """NOT (
        trip_distance > 0 AND trip_distance < 100
        AND passenger_count BETWEEN 1 AND 6 AND dropoff_datetime > pickup_datetime)""",
    "silver_no_null_keys": " OR ".join(f"isnull({name})" for name in REQUIRED_COLUMNS),
}


@dataclass(frozen=True)
class Check:
    """A data-quality check. ``passes`` and ``metrics`` are SQL over the layer's measurements."""

    name: str
    mode: str
    passes: str
    metrics: Mapping[str, str]


def _build_metric_exprs(*metric_names: str) -> dict[str, str]:
    """Map metric names to SQL. Shares are checked unrounded but reported to 4 decimal places."""
    rounded = {
        name: f"round({name} * 1e4) / 1e4"
        for name in ("removed_share", "unmatched_share")
    }
    return {name: rounded.get(name, name) for name in metric_names}


CHECKS = {
    "bronze": (
        Check(
            "bronze_not_empty",
            BLOCKING,
            "rows > 0",
            _build_metric_exprs("rows", "source_files"),
        ),
        Check(
            "bronze_schema_evolved",
            WARNING,
            "has_cbd_congestion_fee OR NOT has_2025_files",
            _build_metric_exprs("has_2025_files", "has_cbd_congestion_fee"),
        ),
    ),
    "silver": (
        *(
            Check(name, BLOCKING, f"{name} = 0", {"bad_rows": name})
            for name in TRIP_VIOLATION_CONDITIONS
        ),
        Check(
            "silver_reconciles_with_bronze",
            BLOCKING,
            "silver_rows <= bronze_rows AND removed_share <= max_removed_share",
            _build_metric_exprs(
                "bronze_rows", "silver_rows", "removed_share", "max_removed_share"
            ),
        ),
        Check(
            "silver_zones_resolved",
            WARNING,
            "unmatched_share <= max_unmatched_share",
            _build_metric_exprs("unmatched_pickup_zones", "unmatched_share"),
        ),
    ),
    "gold": (
        Check(
            "gold_demand_reconciles_with_silver",
            NON_BLOCKING,
            "gold_trips = silver_rows",
            _build_metric_exprs("gold_trips", "silver_rows"),
        ),
        Check(
            "gold_congestion_impact_has_both_eras",
            NON_BLOCKING,
            "eras = 2",
            _build_metric_exprs("eras"),
        ),
    ),
}


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame. On Parquet this reads only the footers."""
    return df.selectExpr(f"count(*) AS {alias}")


def distinct_count(
    df: DataFrame, column: str, alias: str = "distinct_count"
) -> DataFrame:
    """Return the exact count of a column's distinct non-null values as a single-row DataFrame."""
    return df.agg(count_distinct(column).alias(alias))


def count_violations(condition: str) -> Column:
    """Return an aggregate counting rows where a SQL condition is true. Null is not a violation."""
    return count_if(expr(condition))


def violation_counts(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each named SQL condition in a single scan."""
    counts = [
        struct(
            lit(name).alias("condition_name"),
            count_violations(condition).alias("bad_rows"),
        )
        for name, condition in conditions.items()
    ]
    if not counts:
        raise ValueError("give at least one condition")
    measurements = df.agg(array(counts).alias("counts"), count("*").alias("total_rows"))
    results = measurements.select(inline("counts"), "total_rows")
    return results.withColumn("passed", col("bad_rows") == 0)


def run_bronze_checks(
    bronze: DataFrame, listed_files: Iterable[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that Bronze is not empty and has the fee column if any file is from the fee year.

    The monthly files in ``listed_files`` count even if they contributed no rows to Bronze.
    """
    fee_year_prefix = f"{settings.file_prefix}{settings.fee_start.year}-"
    fee_year_listed = any(name.startswith(fee_year_prefix) for name in listed_files)
    fee_year_loaded = count_if(is_monthly_file(SOURCE_FILE, fee_year_prefix)) > 0
    per_file = bronze.groupBy(SOURCE_FILE).count()
    measurements = per_file.agg(
        expr("coalesce(sum(count), 0) AS rows"),
        count(SOURCE_FILE).alias("source_files"),
        (fee_year_loaded | lit(fee_year_listed)).alias("has_2025_files"),
        lit(has_column(bronze, FEE_COLUMN)).alias("has_cbd_congestion_fee"),
    )
    return _evaluate_checks("bronze", measurements)


def run_silver_checks(
    silver: DataFrame, bronze: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check trip validity, row-count reconciliation with Bronze, and zone lookup coverage."""
    silver_counts = silver.agg(
        count("*").alias("silver_rows"),
        count_violations("pickup_borough IS NULL").alias("unmatched_pickup_zones"),
        *(
            count_violations(condition).alias(name)
            for name, condition in TRIP_VIOLATION_CONDITIONS.items()
        ),
    )
    measurements = _with_removed_share(silver_counts, bronze, settings).withColumns(
        {
            "unmatched_share": share("unmatched_pickup_zones", "silver_rows"),
            "max_unmatched_share": lit(settings.max_unmatched_share),
        }
    )
    return _evaluate_checks("silver", measurements)


def run_gold_checks(
    demand: DataFrame, impact: DataFrame, silver: DataFrame
) -> DataFrame:
    """Check that hourly demand reconciles with Silver and that the impact report has both eras."""
    measurements = _combine_measurements(
        demand.selectExpr("coalesce(sum(trips), 0) AS gold_trips"),
        distinct_count(impact, ERA, "eras"),
        row_count(silver, "silver_rows"),
    )
    return _evaluate_checks("gold", measurements)


def row_counts_reconcile(
    silver_counts: DataFrame, bronze: DataFrame, settings: Settings = DEFAULTS
) -> bool:
    """Return whether the ``silver_rows`` count in a single-row DataFrame reconciles with Bronze."""
    check = next(
        c for c in CHECKS["silver"] if c.name == "silver_reconciles_with_bronze"
    )
    return (
        _with_removed_share(silver_counts, bronze, settings)
        .selectExpr(check.passes)
        .first()[0]
    )


def _with_removed_share(
    silver_counts: DataFrame, bronze: DataFrame, settings: Settings
) -> DataFrame:
    return _combine_measurements(
        silver_counts, row_count(bronze, "bronze_rows")
    ).withColumns(
        {
            "removed_share": share(expr("bronze_rows - silver_rows"), "bronze_rows"),
            "max_removed_share": lit(settings.max_removed_share),
        }
    )


def _combine_measurements(*single_row_dfs: DataFrame) -> DataFrame:
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), single_row_dfs
    )
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))


def _evaluate_checks(layer: str, measurements: DataFrame) -> DataFrame:
    row_exprs = [
        f"""named_struct(
            'layer', '{layer}', 'check_name', '{check.name}', 'check_mode', '{check.mode}',
            'passed', {check.passes}, 'metric', '{metric}', 'metric_value', double({value}))"""
        for check in CHECKS[layer]
        for metric, value in check.metrics.items()
    ]
    return measurements.selectExpr(f"inline(array({', '.join(row_exprs)}))")
