"""Full refresh with quality gates: write and validate each layer before building the next."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from faremill.operators import checks
from faremill.operators.reports import DEMAND_REPORT, IMPACT_REPORT, REPORTS
from faremill.plans import layers
from faremill.session import create_small_df
from faremill.sources import files
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripSource

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass
class RefreshResult:
    """A run's output table row counts by layer, and one row per check metric."""

    tables: dict[str, dict[str, int]] = field(default_factory=dict)
    metrics: list[Row] = field(default_factory=list)

    @property
    def built(self) -> dict[str, int]:
        """Row count of each layer written. For Gold, this is the sum over all four reports."""
        return {
            layer: sum(row_counts.values()) for layer, row_counts in self.tables.items()
        }

    @property
    def outcomes(self) -> dict[str, bool]:
        """Whether each executed check passed, keyed by check name."""
        return {row.check_name: row.passed for row in self.metrics}

    @property
    def ok(self) -> bool:
        """True unless a blocking check failed."""
        return all(
            row.passed for row in self.metrics if row.check_mode == checks.BLOCKING
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the outcome and metrics of every check that ran."""
        return create_small_df(spark, self.metrics, checks.REPORT_SCHEMA)

    def steps(self, spark: SparkSession) -> DataFrame:
        """List layers and checks in order as ``built``, ``passed``, ``failed`` or ``skipped``."""
        status = {
            name: "passed" if passed else "failed"
            for name, passed in self.outcomes.items()
        }
        status |= dict.fromkeys(self.built, "built")
        rows = [
            (step, layer, status.get(step, "skipped"), self.built.get(step), self.ok)
            for layer in LAYERS
            for step in (layer, *(check.name for check in checks.CHECKS[layer]))
        ]
        schema = (
            "step string, layer string, status string, row_count bigint, run_ok boolean"
        )
        return create_small_df(spark, rows, schema)


def build_layer(lake: Lakehouse, source: TripSource, layer: str) -> dict[str, int]:
    """Rebuild one layer without checks and return the row count per table."""
    if layer == "bronze":
        return {layer: layers.ingest_bronze(lake, source.trips())}
    if layer == "silver":
        return {layer: layers.build_silver(lake, source.zones())}
    return layers.build_gold(lake)


def build_all(lake: Lakehouse, source: TripSource) -> dict[str, int]:
    """Rebuild all layers without checks and return the row count per layer."""
    return RefreshResult(
        {layer: build_layer(lake, source, layer) for layer in LAYERS}
    ).built


def check_layer(
    lake: Lakehouse, layer: str, listed_files: Sequence[str] = ()
) -> DataFrame:
    """Run the checks for one stored layer. ``listed_files`` are included even if empty."""
    if layer == "bronze":
        return checks.run_bronze_checks(lake.bronze.read(), listed_files, lake.settings)
    if layer == "silver":
        return checks.run_silver_checks(
            lake.silver.read(), lake.bronze.read(), lake.settings
        )
    demand = lake.gold(DEMAND_REPORT).read()
    impact = lake.gold(IMPACT_REPORT).read()
    return checks.run_gold_checks(demand, impact, lake.silver.read())


def check_all(lake: Lakehouse, source: TripSource) -> DataFrame:
    """Run all ten checks on the stored layers without stopping at failed checks."""
    listed_files = source.names()
    return reduce(
        DataFrame.union, (check_layer(lake, layer, listed_files) for layer in LAYERS)
    )


def run_gated(
    lake: Lakehouse,
    write_layer: Callable[[str], dict[str, int]],
    listed_files: Sequence[str] = (),
) -> RefreshResult:
    """Write each layer in order and validate all its stored data, stopping on a blocking failure.

    ``write_layer`` takes a layer name and returns the row counts of the tables it wrote.
    """
    result = RefreshResult()
    for layer in LAYERS:
        if row_counts := write_layer(layer):
            result.tables[layer] = row_counts
        metrics = check_layer(lake, layer, listed_files).collect()
        result.metrics += metrics
        for row in metrics:
            if not row.passed:
                log.warning(
                    "%s failed: %s is %s", row.check_name, row.metric, row.metric_value
                )
        if not result.ok:
            log.error("the run stops after %s", layer)
            break
    return result


def refresh(lake: Lakehouse, source: TripSource, resume: bool = False) -> RefreshResult:
    """Rebuild and validate Bronze, Silver and Gold, stopping if a blocking check fails.

    The failed layer is kept for inspection, and downstream layers are left unchanged.

    With ``resume``, continue an interrupted run: reuse Bronze if that run completed it, along with
    any layer built from the current version of its upstream layer. Reused layers are validated
    again, so resuming cannot bypass a quality gate.
    """
    if not resume and _is_current(lake, "bronze"):
        files.create_text_file(lake.spark, _outdated_marker_path(lake), "")

    def write_layer(layer: str) -> dict[str, int]:
        return (
            {}
            if resume and _is_current(lake, layer)
            else build_layer(lake, source, layer)
        )

    return run_gated(lake, write_layer, source.names())


def _outdated_marker_path(lake: Lakehouse) -> str:
    """Return the path of the marker written when a refresh starts replacing the current Bronze."""
    return files.join_path(
        lake.progress("refresh"), f"outdated-bronze-{lake.bronze.current().number}"
    )


def _is_current(lake: Lakehouse, layer: str) -> bool:
    if layer == "bronze":
        return lake.bronze.exists() and not files.exists(
            lake.spark, _outdated_marker_path(lake)
        )
    source = lake.bronze if layer == "silver" else lake.silver
    tables = [lake.silver] if layer == "silver" else map(lake.gold, REPORTS)
    version = source.current().number
    return all(
        table.current().notes.get(layers.BUILT_FROM) == version for table in tables
    )
