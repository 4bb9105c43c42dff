"""Pipeline settings that can be overridden per deployment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Policy dates, report scope and data quality thresholds.

    Attributes:
        file_prefix: Monthly files must match ``<file_prefix>*.parquet``; other files are ignored.
        fee_start: Fee start date. Pickups on or after this date belong to the ``after`` era.
        fee_borough: Pickup borough covered by the congestion impact report.
        study_start: Start date (inclusive) of the period used for time-series analyses.
        study_end: End date (exclusive) of that period.
        top_routes: Number of routes in the top routes report.
        max_removed_share: Maximum fraction of raw rows that cleaning may remove.
        max_unmatched_share: Maximum fraction of cleaned trips that may lack a pickup borough.
        incremental: Partition the layers by source file, so that a reissued file can be replaced
            without rewriting the others. A full rebuild is cheaper when this is disabled.
    """

    file_prefix: str = "yellow_tripdata_"
    fee_start: date = date(2025, 1, 1)
    fee_borough: str = "Manhattan"
    study_start: date = date(2024, 10, 1)
    study_end: date = date(2025, 4, 1)
    top_routes: int = 20
    max_removed_share: float = 0.30
    max_unmatched_share: float = 0.01
    incremental: bool = False


DEFAULTS = Settings()
