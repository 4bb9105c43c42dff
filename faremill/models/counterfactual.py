"""Counterfactual models that train on pre-fee trips and score post-fee trips.

No post-fee data leaks into training, so the difference between predicted and actual values
measures what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, greatest, lit, log

from faremill.columns import CARD_PAYMENT, ERA, ROUTE_COLUMNS
from faremill.models.additive import (
    Factor,
    log_binned_factor,
    fit_ridge,
    fit_logistic,
    hashed_factor,
    indexed,
)

# The smallest distance that a meter records.
MIN_DISTANCE_MILES = 0.01


def _hour_weekend_factor() -> Factor:
    is_weekend = "int(weekday(date(pickup_datetime)) >= 5)"
    return Factor(expr(f"int(pickup_hour) + 24 * {is_weekend}"), 48)


def predict_durations_without_fee(silver: DataFrame) -> DataFrame:
    """Predict each post-fee trip's duration in minutes under pre-fee traffic conditions.

    The target is log minutes per mile, so unseen distances fall back to the typical pace.
    """
    factors = [
        log_binned_factor("trip_distance", low=MIN_DISTANCE_MILES, high=100, ratio=1.2),
        _hour_weekend_factor(),
        hashed_factor(["pickup_borough", "dropoff_borough"], 256),
    ]
    miles = greatest("trip_distance", lit(MIN_DISTANCE_MILES))
    log_pace = log(col("trip_duration_min") / miles)
    predicted_log_pace = fit_ridge(
        silver.filter(f"{ERA} = 'before'"), factors, log_pace
    )
    return silver.filter(f"{ERA} = 'after'").select(
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "trip_duration_min",
        (miles * exp(predicted_log_pace)).alias("predicted_min"),
    )


def predict_tip_propensity(silver: DataFrame) -> DataFrame:
    """Predict each post-fee card trip's tip probability from pre-fee tipping patterns.

    Tips are recorded only for card payments, so other trips are excluded.
    """
    factors = [
        hashed_factor(["vendor_id"], 32),
        hashed_factor(["pickup_borough"], 128),
        hashed_factor(["dropoff_borough"], 128),
        _hour_weekend_factor(),
        log_binned_factor("fare_amount", low=3, high=200, ratio=1.4),
        indexed(expr("int(tolls_amount > 0)"), 2),
        indexed(expr("int(congestion_surcharge > 0)"), 2),
    ]
    card_trips = silver.filter(
        f"payment_type = {CARD_PAYMENT} AND tip_amount IS NOT NULL"
    )
    tipped = col("tip_amount") > 0
    tip_probability = fit_logistic(
        card_trips.filter(f"{ERA} = 'before'"), factors, tipped
    )
    return card_trips.filter(f"{ERA} = 'after'").select(
        "vendor_id",
        "pickup_datetime",
        "pickup_location_id",
        "pickup_borough",
        "fare_amount",
        tipped.alias("tipped"),
        tip_probability.alias("tip_probability"),
    )
