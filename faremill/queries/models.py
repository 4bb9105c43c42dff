"""Queries that fit models and return their estimates and predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from faremill.models import anomalies, clusters, counterfactual, forecast, regression
from faremill.models.synthetic_control import fit_synthetic_control
from faremill.queries import inputs
from faremill.settings import DEFAULTS

FORECAST_WEEKS = 2


def fee_effect_regression(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the fee's effect on duration and fare, controlling for route and hour of week."""
    return regression.estimate_fee_effect(inputs.silver(spark, archive_dir))


def fare_regression(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Regress fare on distance and duration for each era."""
    return regression.fit_fare_regression(inputs.load_cleaned_trips(spark, archive_dir))


def duration_counterfactual(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict how long each post-fee trip would have taken without the fee."""
    return counterfactual.predict_durations_without_fee(
        inputs.silver(spark, archive_dir)
    )


def tip_propensity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict tip probability for post-fee card trips using a model trained on pre-fee data."""
    return counterfactual.predict_tip_propensity(inputs.silver(spark, archive_dir))


def zone_demand_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their time-of-day demand profile."""
    return clusters.demand_clusters(inputs.load_cleaned_trips(spark, archive_dir))


def zone_demand_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per location for the study's last two weeks."""
    forecast_start = DEFAULTS.study_end - timedelta(weeks=FORECAST_WEEKS)
    return forecast.forecast_demand(
        inputs.load_cleaned_trips(spark, archive_dir), forecast_start, FORECAST_WEEKS
    )


def synthetic_control_demand(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare daily Manhattan trip counts with the no-fee synthetic control estimate."""
    return fit_synthetic_control(
        inputs.load_silver_with_prior_year(spark, archive_dir)
    ).daily_gaps()


def synthetic_control_weights(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the synthetic control's donor series and their weights."""
    return fit_synthetic_control(
        inputs.load_silver_with_prior_year(spark, archive_dir)
    ).donors


def trip_anomaly_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score each cleaned trip for anomalous combinations of route, time and charges."""
    return anomalies.score_anomalies(inputs.silver(spark, archive_dir))
