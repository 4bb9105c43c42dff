"""Small summary tables derived from Silver, for queries that do not need every trip."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faremill.operators import estimates
from faremill.sources.lakehouse import Lakehouse

ROUTE_SKETCHES_TABLE = "route_sketches"
SAMPLE_TABLE = "silver_sample"


def write_route_sketches(lake: Lakehouse, trips: DataFrame) -> DataFrame:
    """Overwrite the daily distinct-route sketches and return the stored table."""
    table = lake.table(ROUTE_SKETCHES_TABLE)
    table.replace(estimates.daily_route_sketches(trips))
    return table.read()


def write_stratified_sample(
    lake: Lakehouse, silver: DataFrame, per_stratum: int = 2000, seed: int = 0
) -> DataFrame:
    """Overwrite the random sample, stratified by borough and era, and return its means."""
    table = lake.table(SAMPLE_TABLE)
    sizes = estimates.stratum_sizes(silver)
    table.replace(estimates.stratified_sample(silver, sizes, per_stratum, seed))
    return estimates.summarize_sample(table.read(), sizes)
