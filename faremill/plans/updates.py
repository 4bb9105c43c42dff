"""Incrementally update the layers with late-arriving and reissued files.

These jobs require layers built with ``Settings.incremental``. Each job overwrites the partitions
of the delivered files without loading or cleaning other trips; only the checks in
:func:`run_gated_update` scan entire layers. All jobs are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from faremill.columns import DELIVERED_AT, SOURCE_FILE
from faremill.functions.file_names import is_monthly_file
from faremill.operators import cleaning, deliveries, reports
from faremill.operators.joins import broadcast_if_small
from faremill.plans import layers
from faremill.plans.refresh import RefreshResult, run_gated
from faremill.session import create_small_df
from faremill.settings import DEFAULTS, Settings
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripSource
from faremill.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceWithDeliveries:
    """A trip source with additional deliveries applied, for use in a full refresh."""

    source: TripSource
    delivered: DataFrame
    settings: Settings = DEFAULTS

    def trips(self) -> DataFrame:
        return deliveries.apply_deliveries(
            self.source.trips(), self.delivered, self.settings
        )

    def zones(self) -> DataFrame:
        return self.source.zones()

    def names(self) -> list[str]:
        return self.source.names()


def get_latest_deliveries(
    delivered: DataFrame, settings: Settings = DEFAULTS
) -> tuple[list[str], DataFrame]:
    """Return the delivered monthly file names and the rows of each file's latest delivery."""
    versions = _get_delivered_versions(delivered, settings)
    return sorted(versions), _select_version_rows(delivered, versions)


def upsert_deliveries(
    table: Table,
    delivered: DataFrame,
    settings: Settings = DEFAULTS,
    partial: bool = False,
    notes: Mapping | None = None,
) -> list[str]:
    """Replace each monthly file's rows with its latest delivery and return the changed files.

    A delivery older than the stored one is discarded. A delivery with the same timestamp replaces
    it, unless ``partial`` indicates that deliveries arrive in chunks, in which case it is appended.
    """
    incoming, existing = _get_delivered_versions(delivered, settings), {}
    if (
        table.exists()
        and DELIVERED_AT in (stored := table.read({"file": incoming})).columns
    ):
        existing = dict(deliveries.get_latest_versions(stored).dropna().collect())

    accepted = {
        name: ts for name, ts in incoming.items() if ts >= existing.get(name, ts)
    }
    replaced = [
        name
        for name, ts in accepted.items()
        if not (partial and existing.get(name) == ts)
    ]
    table.append(
        _select_version_rows(delivered, accepted),
        layers.PARTITION_BY_FILE,
        notes,
        instead_of={"file": replaced},
    )
    return sorted(accepted)


def upsert_bronze(lake: Lakehouse, delivered: DataFrame) -> list[str]:
    """Upsert delivered files into Bronze and return the names of those replaced or added.

    Without a ``delivered_at`` column, each file overwrites the stored rows with the same file name.
    """
    incoming = layers.with_load_time(delivered)
    if DELIVERED_AT in incoming.columns:
        changed = upsert_deliveries(lake.bronze, incoming, lake.settings)
    else:
        changed = sorted(
            name for (name,) in incoming.select(SOURCE_FILE).distinct().collect()
        )
        lake.bronze.append(
            incoming, layers.PARTITION_BY_FILE, instead_of={"file": changed}
        )
    log.info("bronze took in %s", ", ".join(changed) or "nothing")
    return changed


def update_silver(lake: Lakehouse, changed: Sequence[str], trips: DataFrame) -> int:
    """Replace the changed files' rows in all months with ``trips`` and return the count written."""
    silver = _require_table(lake.silver)
    notes = _get_provenance_after_update(silver, lake.bronze, changed)
    return silver.append(trips, notes=notes, instead_of={"file": changed}, compact=True)


def update_gold(
    lake: Lakehouse, changed: Sequence[str], trips: DataFrame
) -> dict[str, int]:
    """Recompute the changed files' totals from ``trips`` and rebuild the reports.

    Returns the row count per report.
    """
    totals = _require_table(lake.totals)
    notes = _get_provenance_after_update(totals, lake.silver, changed)
    totals.append(
        layers.aggregate_totals_by_file(trips),
        notes=notes,
        instead_of={"file": changed},
    )
    return layers.write_reports(lake, totals.read(), reports.REPORTS, notes)


def sync_silver(lake: Lakehouse, zones: DataFrame) -> None:
    """Clean and load the Bronze files that changed since Silver was last updated."""
    changed = _find_stale_files(lake.silver, lake.bronze)
    if changed is None:
        layers.build_silver(lake.with_settings(incremental=True), zones)
    else:
        raw = lake.bronze.read({"file": changed})
        update_silver(lake, changed, cleaning.silver_trips(raw, zones, lake.settings))


def sync_gold(lake: Lakehouse) -> dict[str, int]:
    """Apply Silver changes since the last Gold update and return the row count per report."""
    changed = _find_stale_files(lake.totals, lake.silver)
    if changed is None:
        return layers.build_gold(lake.with_settings(incremental=True))
    return update_gold(lake, changed, lake.silver.read({"file": changed}))


def run_gated_update(
    lake: Lakehouse, delivered: DataFrame, zones: DataFrame
) -> RefreshResult:
    """Propagate new and reissued files through the layers, with the same checks as a refresh.

    Each layer is fully validated before the next is written, so an upstream blocking failure leaves
    Gold unchanged. Pending changes are derived from the stored tables rather than the delivery, so
    files left upstream by a blocked or interrupted run are also propagated. After an ``ok`` run,
    every table matches a full rebuild. Changes to the zone lookup require a full refresh.
    """
    _require_table(lake.bronze)

    def write_layer(layer: str) -> dict[str, int]:
        if layer == "gold":
            return sync_gold(lake)
        if layer == "silver":
            sync_silver(lake, zones)
        else:
            upsert_bronze(lake, delivered)
        return {layer: lake.table(layer).read().count()}

    return run_gated(lake, write_layer)


def _find_stale_files(table: Table, source: Table) -> list[str] | None:
    """Return files changed upstream since ``table`` was built, or None if a rebuild is needed."""
    version = table.current()
    if "file" not in version.layout:
        return None
    return source.changed_since(version.notes.get(layers.BUILT_FROM), "file")


def _get_provenance_after_update(
    table: Table, source: Table, changed: Sequence[str]
) -> dict[str, int]:
    """Return current provenance if ``changed`` covers all stale files, otherwise an empty dict."""
    stale = _find_stale_files(table, source)
    return (
        layers.get_provenance(source)
        if stale is not None and {*stale} <= {*changed}
        else {}
    )


def _get_delivered_versions(
    delivered: DataFrame, settings: Settings
) -> dict[str, datetime]:
    monthly = delivered.filter(is_monthly_file(SOURCE_FILE, settings.file_prefix))
    return dict(deliveries.get_latest_versions(monthly).collect())


def _select_version_rows(
    delivered: DataFrame, versions: Mapping[str, datetime]
) -> DataFrame:
    schema = f"{SOURCE_FILE} string, {DELIVERED_AT} timestamp_ntz"
    versions_df = create_small_df(delivered.sparkSession, versions.items(), schema)
    return deliveries.get_delivery_rows(delivered, broadcast_if_small(versions_df))


def _require_table(table: Table) -> Table:
    if not table.exists():
        raise FileNotFoundError(
            f"nothing to update at {table.path}; build the layer in full first"
        )
    return table
