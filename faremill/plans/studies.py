"""Registry of the profiles, audits and analyses that run on a data root's stored layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from faremill.models import anomalies, clusters, counterfactual, forecast, regression
from faremill.models.synthetic_control import fit_synthetic_control
from faremill.operators import (
    audits,
    demand,
    distributions,
    district,
    estimates,
    impact,
    network,
    profiles,
    traffic,
)
from faremill.plans import summaries
from faremill.settings import Settings
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import LandingFolder, TripArchive


@dataclass(frozen=True)
class Inputs:
    """Inputs available to a study. Each layer is read only when accessed."""

    lake: Lakehouse
    source: LandingFolder | TripArchive

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read()

    @property
    def silver(self) -> DataFrame:
        return self.lake.silver.read()

    @property
    def zones(self) -> DataFrame:
        return self.source.zones()

    @property
    def settings(self) -> Settings:
        return self.lake.settings


def _backtest(on: Inputs) -> DataFrame:
    return forecast.forecast_demand(
        on.silver, on.settings.study_end - timedelta(weeks=2), weeks=2
    )


def _with_liability(on: Inputs) -> DataFrame:
    return district.with_liability(on.silver, on.source.district())


def _distinct_routes(on: Inputs) -> DataFrame:
    return estimates.estimate_rolling_distinct_routes(
        summaries.write_route_sketches(on.lake, on.silver)
    )


STUDIES: dict[str, Callable[[Inputs], DataFrame]] = {
    "file-counts": lambda on: profiles.count_raw_file_rows(
        on.source.listing(), on.source.trips(), on.settings
    ),
    "file-schemas": lambda on: profiles.detect_schema_drift(on.source.file_schemas()),
    "rows-per-file": lambda on: profiles.count_rows_per_file(on.bronze),
    "fee-nulls": lambda on: profiles.profile_nulls(on.bronze),
    "columns": lambda on: profiles.profile_columns(on.bronze),
    "trips-by-era": lambda on: profiles.count_trips_by_era(on.silver),
    "top-boroughs": lambda on: profiles.top_boroughs(on.silver),
    "fee-by-era": lambda on: profiles.average_fee_by_era(on.silver),
    "averages": lambda on: profiles.overall_averages(on.silver),
    "rule-failures": lambda on: audits.count_rule_failures(on.bronze),
    "sensitivity": lambda on: audits.cleaning_sensitivity(
        on.bronze, on.zones, on.settings
    ),
    "duplicates": lambda on: audits.find_duplicate_records(on.bronze),
    "out-of-month": lambda on: audits.count_trips_by_month_offset(
        on.silver, on.settings
    ),
    "unmatched": lambda on: audits.find_unmatched_locations(on.silver, on.zones),
    "voided": lambda on: audits.voided_revenue(
        on.silver, on.bronze, on.zones, on.settings
    ),
    "drift": lambda on: distributions.file_drift(on.silver),
    "fare-outliers": lambda on: distributions.find_fare_outliers(on.silver),
    "percentiles": lambda on: distributions.trip_percentiles(on.silver),
    "seasonal": lambda on: impact.seasonally_adjusted_impact(on.silver, on.settings),
    "cutoff-sweep": lambda on: impact.cutoff_sweep(on.silver, on.settings),
    "by-zone": lambda on: impact.compare_eras_by_zone(on.silver),
    "route-shift": lambda on: impact.compare_route_ranks(on.silver, on.settings),
    "duration-split": lambda on: impact.decompose_duration_change(
        on.silver, on.settings
    ),
    "fee-flows": lambda on: impact.fee_flows(on.silver),
    "district": lambda on: district.infer_district(on.silver),
    "fee-collection": lambda on: district.collection_audit(_with_liability(on)),
    "event-study": lambda on: district.event_study(_with_liability(on), on.settings),
    "week-grid": lambda on: demand.weekday_hour_grid(on.silver),
    "daily-trend": lambda on: demand.daily_trend(on.silver),
    "revenue-rollup": lambda on: demand.revenue_rollup(on.silver),
    "traffic-load": lambda on: traffic.concurrent_trips(on.silver),
    "quantiles": lambda on: estimates.approximate_quantiles(on.silver),
    "distinct-routes": _distinct_routes,
    "heavy-routes": lambda on: estimates.find_frequent_routes(on.silver),
    "sample": lambda on: summaries.write_stratified_sample(on.lake, on.silver),
    "bootstrap": lambda on: estimates.bootstrap_interval(on.silver, on.settings),
    "flow-rank": lambda on: network.flow_rank(on.silver),
    "travel-times": lambda on: network.travel_times(on.silver),
    "catchments": lambda on: network.catchments(on.silver),
    "fee-effect": lambda on: regression.estimate_fee_effect(on.silver, on.settings),
    "fare-model": lambda on: regression.fit_fare_regression(on.silver),
    "durations-without-fee": lambda on: counterfactual.predict_durations_without_fee(
        on.silver
    ),
    "tip-propensity": lambda on: counterfactual.predict_tip_propensity(on.silver),
    "clusters": lambda on: clusters.demand_clusters(on.silver),
    "forecast": _backtest,
    "synthetic-control": lambda on: fit_synthetic_control(
        on.silver, on.settings
    ).daily_gaps(),
    "anomalies": lambda on: anomalies.score_anomalies(on.silver),
}
