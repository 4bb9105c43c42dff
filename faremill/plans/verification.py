"""Periodic reconciliation of the published reports against the raw files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from faremill.operators import cleaning, reports
from faremill.plans.layers import read_published_reports
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripSource
from faremill.sources.scratch import materialize_with_metric

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerificationResult:
    """Differences found by rebuilding from the raw files.

    Attributes:
        differences: The report rows found only in the snapshot or only in the rebuild.
        difference_count: The number of rows in ``differences``.
        changed_counts: Layer -> (expected rows, rebuilt rows), where the two differ.
    """

    differences: DataFrame
    difference_count: int
    changed_counts: dict[str, tuple[int, int]]

    @property
    def ok(self) -> bool:
        """Whether all report rows and layer row counts match."""
        return not self.difference_count and not self.changed_counts


def verify(
    lake: Lakehouse, source: TripSource, expected_rows: Mapping[str, int] | None = None
) -> VerificationResult:
    """Recompute the reports from the raw files and compare them with the published snapshots.

    No quality checks run, so nothing under the data root is overwritten. ``expected_rows`` gives
    the expected ``bronze`` and ``silver`` row counts and defaults to those of the stored layers.
    """
    published = reports.union_reports(read_published_reports(lake))
    if expected_rows is None:
        tables = {"bronze": lake.bronze, "silver": lake.silver}
        expected_rows = {
            name: t.read().count() for name, t in tables.items() if t.exists()
        }

    raw = source.trips()
    silver = cleaning.silver_trips(raw, source.zones(), lake.settings)
    totals, trip_count = materialize_with_metric(
        reports.aggregate_report_totals(silver), reports.total_trip_count()
    )
    gold = {
        name: spec.build(totals, lake.settings)
        for name, spec in reports.REPORTS.items()
    }
    differences = reports.diff_reports(published, reports.union_reports(gold))

    actual_rows = {"bronze": raw.count(), "silver": trip_count}
    changed_counts = {
        name: (expected, actual_rows[name])
        for name, expected in expected_rows.items()
        if expected != actual_rows[name]
    }
    result = VerificationResult(
        *materialize_with_metric(differences, count("*")), changed_counts
    )
    if not result.ok:
        log.error(
            "verification failed: %d report rows differ; row counts (expected, found): %s",
            result.difference_count,
            result.changed_counts,
        )
    return result
