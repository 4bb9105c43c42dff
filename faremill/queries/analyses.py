"""Analyses of fee impact, demand and the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.operators import (
    demand,
    distributions,
    district,
    estimates,
    impact,
    network,
    traffic,
)
from faremill.plans import summaries
from faremill.queries import inputs
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import TripArchive


def seasonal_adjusted_impact(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare the pre/post-fee change with the change over the same months a year earlier."""
    return impact.seasonally_adjusted_impact(
        inputs.load_silver_with_prior_year(spark, archive_dir)
    )


def cutoff_sweep(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the before-and-after comparison for every possible fee start date."""
    return impact.cutoff_sweep(inputs.silver(spark, archive_dir))


def impact_by_zone(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare demand, fare and speed between eras for each pickup zone."""
    return impact.compare_eras_by_zone(inputs.silver(spark, archive_dir))


def route_shift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each borough's busiest routes before and after the fee."""
    return impact.compare_route_ranks(inputs.silver(spark, archive_dir))


def duration_change_split(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decompose the change in trip duration, controlling for route and hour."""
    return impact.decompose_duration_change(inputs.silver(spark, archive_dir))


def borough_fee_flows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count total and fee-paying trips between boroughs."""
    return impact.fee_flows(inputs.silver(spark, archive_dir))


def weekday_hour_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize demand, speed and tipping by weekday, hour and era."""
    return demand.weekday_hour_grid(inputs.load_cleaned_trips(spark, archive_dir))


def daily_demand_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute daily trips and revenue per borough, with running aggregates."""
    return demand.daily_trend(inputs.silver(spark, archive_dir))


def revenue_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Roll up revenue and fees by month, borough and zone, including the grand total."""
    return demand.revenue_rollup(inputs.silver(spark, archive_dir))


def trip_percentiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute exact median and tail fare, distance and duration percentiles by borough and era."""
    return distributions.trip_percentiles(inputs.silver(spark, archive_dir))


def concurrent_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute peak concurrent trips per pickup borough and day."""
    return traffic.concurrent_trips(inputs.silver(spark, archive_dir))


def approx_trip_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate medians and tail quantiles per pickup location and era."""
    return estimates.approximate_quantiles(
        inputs.load_cleaned_trips(spark, archive_dir)
    )


def approx_distinct_routes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate daily and trailing four-week distinct route counts from stored daily sketches."""
    lake = Lakehouse.scratch(spark)
    trips = inputs.load_cleaned_trips(spark, archive_dir)
    return estimates.estimate_rolling_distinct_routes(
        summaries.write_route_sketches(lake, trips)
    )


def approx_heavy_routes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find frequent routes (heavy hitters) by share of each era's trips."""
    return estimates.find_frequent_routes(inputs.load_cleaned_trips(spark, archive_dir))


def sampled_impact_preview(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write a random sample stratified by borough and era, and return its means."""
    return summaries.write_stratified_sample(
        Lakehouse.scratch(spark), inputs.silver(spark, archive_dir)
    )


def impact_bootstrap_interval(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the changes in fare, distance and duration."""
    return estimates.bootstrap_interval(inputs.silver(spark, archive_dir))


def zone_flow_rank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank locations by where a random walk over the trip graph ends up."""
    return network.flow_rank(inputs.load_cleaned_trips(spark, archive_dir))


def zone_travel_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the shortest travel times between locations for each era."""
    return network.travel_times(inputs.load_cleaned_trips(spark, archive_dir))


def zone_catchments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group locations into catchment areas by their dominant flows in each era."""
    return network.catchments(inputs.load_cleaned_trips(spark, archive_dir))


def fee_district(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Infer which locations are in the fee district from the fees paid there."""
    return district.infer_district(inputs.load_cleaned_trips(spark, archive_dir))


def fee_collection_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize fee undercharges and overcharges per vendor and month."""
    return district.collection_audit(_with_liability(spark, archive_dir))


def fee_event_study(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare weekly demand and speed between fee-liable trips and all other trips."""
    return district.event_study(_with_liability(spark, archive_dir))


def _with_liability(spark: SparkSession, archive_dir: str) -> DataFrame:
    published = TripArchive(spark, archive_dir).district()
    return district.with_liability(
        inputs.load_cleaned_trips(spark, archive_dir), published
    )
