"""Run history, stored under the data root to track metrics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lit

from faremill.functions.clock import utc_now
from faremill.plans.refresh import RefreshResult
from faremill.session import create_small_df
from faremill.sources.lakehouse import Lakehouse

RUN_METRICS_SCHEMA = (
    "layer string, step string, check_mode string, status string, metric string, "
    "metric_value double"
)


def build_run_metrics(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """Build a DataFrame of a run's output table row counts and check metrics."""
    rows = []
    for layer, tables in result.tables.items():
        total = result.built[layer]
        row_counts = (
            {**tables, "gold_rows_total": total} if layer == "gold" else {"rows": total}
        )
        rows += [(layer, layer, None, "built", *entry) for entry in row_counts.items()]
    for layer, check, mode, passed, *metric in result.metrics:
        rows.append((layer, check, mode, "passed" if passed else "failed", *metric))
    return create_small_df(spark, rows, RUN_METRICS_SCHEMA).withColumn(
        "run_ok", lit(result.ok)
    )


def record_run(lake: Lakehouse, result: RefreshResult) -> None:
    """Append a run's metrics to the history with its ``run_no`` and UTC ``finished_at``."""
    run_no = lit(lake.run_history.current().number + 1).alias("run_no")
    metrics = build_run_metrics(lake.spark, result).select(
        run_no, utc_now().alias("finished_at"), "*"
    )
    lake.run_history.append(metrics.coalesce(1))


def with_previous_values(lake: Lakehouse) -> DataFrame:
    """Return the run history with each metric's previously recorded value."""
    window = Window.partitionBy("step", "metric").orderBy("run_no")
    return lake.run_history.read().withColumn(
        "previous_value", lag("metric_value").over(window)
    )
