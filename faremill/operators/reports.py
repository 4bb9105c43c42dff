"""The four Gold reports.

Trips are first pre-aggregated into *totals*: exact counts and sums at two grains, hour and route.
Each report is a rollup of these totals. Totals are additive across files and batches, so full
rebuilds, incremental updates and streaming all produce identical reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    lit,
    when,
)

from faremill.columns import ERA
from faremill.functions.numbers import (
    merge_sums_and_counts,
    round_binary,
    exact_sum_and_count,
    tally_mean,
    tally_sum,
)
from faremill.operators.ranks import build_rank_order, top_k
from faremill.settings import DEFAULTS, Settings

IMPACT_REPORT = "gold_congestion_impact"
DEMAND_REPORT = "gold_demand_by_hour"
REVENUE_REPORT = "gold_revenue_by_borough"
ROUTES_REPORT = "gold_top_routes"

HOUR_KEYS = (ERA, "pickup_hour", "pickup_borough")
ROUTE_KEYS = ("pickup_zone", "dropoff_zone")
GRAINS = {"hour": HOUR_KEYS, "route": ROUTE_KEYS}
AMOUNT_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "trip_duration_min",
    "cbd_congestion_fee",
)


def aggregate_report_totals(
    silver: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trips at both grains, optionally also by ``extra_keys`` such as the source file.

    Both grains share one scan, so unmaterialized trips are cleaned only once. Grouping sets also
    reduce far more rows before the shuffle than a single aggregation on all five keys.
    """
    grouping_sets = [[*extra_keys, *keys] for keys in GRAINS.values()]
    grain = when(grouping(ERA) == 0, "hour").otherwise("route")
    grouped = silver.groupingSets(grouping_sets, *extra_keys, *HOUR_KEYS, *ROUTE_KEYS)
    return grouped.agg(*_build_total_aggregates(), grain.alias("grain"))


def _build_total_aggregates() -> list[Column]:
    return [
        count("*").alias("trips"),
        *(exact_sum_and_count(name).alias(name) for name in AMOUNT_COLUMNS),
    ]


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per group."""
    aggregates = (merge_sums_and_counts(name).alias(name) for name in AMOUNT_COLUMNS)
    grouped = totals.groupBy("grain", *HOUR_KEYS, *ROUTE_KEYS)
    return grouped.agg(F.sum("trips").alias("trips"), *aggregates)


def total_trip_count() -> Column:
    """Return an aggregate expression for the number of trips covered by the totals."""
    return expr("coalesce(sum(IF(grain = 'hour', trips, 0)), 0)")


def in_fee_borough(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for pickups in the fee borough (case- and whitespace-sensitive)."""
    return col("pickup_borough") == settings.fee_borough


@dataclass(frozen=True)
class Measure:
    """A report measure: the rounded mean or sum of an amount column."""

    amount: str
    places: int = 2
    aggregate: Callable[[str], Column] = tally_mean


@dataclass(frozen=True)
class Report:
    """Definition of a Gold table with a trip count and measures per group.

    Attributes:
        grain: Grain of the totals to aggregate.
        keys: Grouping columns.
        measures: Output columns that follow ``trips``.
        scope: Builds a filter on the keys of the totals to select which trips are included.
        ranked_by: Column to sort by, descending. If None, the report is sorted by its keys.
        top_only: Whether to limit the report to the first ``top_routes`` rows.
    """

    grain: str
    keys: tuple[str, ...]
    measures: Mapping[str, Measure]
    scope: Callable[[Settings], Column] = lambda settings: lit(True)
    ranked_by: str | None = None
    top_only: bool = False

    def own_totals(self, silver: DataFrame) -> DataFrame:
        """Aggregate at this report's grain only, allowing predicate pushdown and column pruning."""
        return silver.groupBy(*GRAINS[self.grain]).agg(
            *_build_total_aggregates(), lit(self.grain).alias("grain")
        )

    def build(self, totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        """Build the report from pre-aggregated totals."""
        measures = (
            round_binary(measure.aggregate(measure.amount), measure.places).alias(name)
            for name, measure in self.measures.items()
        )
        filtered = totals.filter(f"grain = '{self.grain}'").filter(self.scope(settings))
        report_df = filtered.groupBy(*self.keys).agg(
            F.sum("trips").alias("trips"), *measures
        )
        if self.top_only:
            return top_k(report_df, self.ranked_by, self.keys, settings.top_routes)
        return report_df

    def order(self) -> list[Column]:
        """Return the report's sort order, with ties broken by its keys."""
        if self.ranked_by:
            return build_rank_order(self.ranked_by, self.keys)
        return [asc_nulls_last(key) for key in self.keys]


REPORTS = {
    IMPACT_REPORT: Report(
        grain="hour",
        keys=(ERA,),
        measures={
            "avg_fare": Measure("fare_amount"),
            "avg_tip": Measure("tip_amount"),
            "avg_distance": Measure("trip_distance"),
            "avg_duration_min": Measure("trip_duration_min", places=1),
            "avg_congestion_fee": Measure("cbd_congestion_fee", places=3),
        },
        scope=in_fee_borough,
    ),
    DEMAND_REPORT: Report(
        grain="hour",
        keys=("pickup_hour", ERA),
        measures={"avg_fare": Measure("fare_amount")},
    ),
    REVENUE_REPORT: Report(
        grain="hour",
        keys=("pickup_borough", ERA),
        measures={
            "total_revenue": Measure("total_amount", aggregate=tally_sum),
            "avg_revenue_per_trip": Measure("total_amount"),
        },
        scope=lambda settings: isnotnull("pickup_borough"),
        ranked_by="total_revenue",
    ),
    ROUTES_REPORT: Report(
        grain="route",
        keys=ROUTE_KEYS,
        measures={"avg_fare": Measure("fare_amount")},
        scope=lambda settings: isnotnull("pickup_zone") & isnotnull("dropoff_zone"),
        ranked_by="trips",
        top_only=True,
    ),
}


def report(name: str, silver: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a single report directly from Silver trips."""
    return REPORTS[name].build(REPORTS[name].own_totals(silver), settings)


def union_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all four reports, tagged by ``table_name``, filling missing columns with null."""
    tagged = (tables[name].withColumn("table_name", lit(name)) for name in REPORTS)
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    measures = dict.fromkeys(
        name for spec in REPORTS.values() for name in spec.measures
    )
    return unioned.select("table_name", *HOUR_KEYS, *ROUTE_KEYS, "trips", *measures)


def diff_reports(snapshot: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return rows found on only one ``side``, comparing all columns.

    A changed group appears twice, once per side.
    """
    old = snapshot.withColumn("_gain", lit(-1))
    new = rebuilt.withColumn("_gain", lit(1))
    net_counts = (
        old.unionByName(new)
        .groupBy(snapshot.columns)
        .agg(F.sum("_gain").alias("_gain"))
    )
    side = expr("IF(_gain > 0, 'rebuilt', 'snapshot') AS side")
    return net_counts.filter("_gain != 0").select(side, *snapshot.columns)
