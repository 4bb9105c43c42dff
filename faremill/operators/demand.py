"""Demand and revenue over time. Window functions run on daily or hourly aggregates, not trips."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    to_date,
    trunc,
    unix_date,
)

from faremill.columns import CARD_PAYMENT, ERA, ERAS
from faremill.functions.clock import WEEKDAYS, month_start
from faremill.session import create_small_df


def weekday_hour_grid(silver: DataFrame) -> DataFrame:
    """Compute demand, speed and card tip rate per era, weekday and hour, including empty groups."""
    keys = [ERA, "pickup_day_of_week", "pickup_hour"]
    card_filter = (
        f"FILTER (WHERE payment_type = {CARD_PAYMENT} AND tip_amount IS NOT NULL)"
    )
    hourly = silver.groupBy(keys).agg(
        count("*").alias("trips"),
        expr("60 * sum(trip_distance) / sum(trip_duration_min) AS speed_mph"),
        expr(
            f"sum(tip_amount) {card_filter} / sum(fare_amount) {card_filter} AS card_tip_rate"
        ),
    )
    grid = create_small_df(
        silver.sparkSession,
        product(ERAS, WEEKDAYS, range(24)),
        f"{ERA} string, pickup_day_of_week string, pickup_hour bigint",
    )
    filled = grid.join(hourly, keys, "left").fillna({"trips": 0})
    return filled.selectExpr(
        *keys,
        "trips",
        f"try_divide(trips, sum(trips) OVER (PARTITION BY {ERA})) AS share_of_era",
        "speed_mph",
        "card_tip_rate",
    )


def daily_trend(silver: DataFrame) -> DataFrame:
    """Compute daily borough totals, a 7-day trip average and lag, and month-to-date revenue."""
    trips = silver.filter("pickup_borough IS NOT NULL")
    daily = trips.groupBy(
        "pickup_borough", to_date("pickup_datetime").alias("pickup_date")
    ).agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    # Range-based window frames avoid having to fill in days with no trips.
    day_window = Window.partitionBy("pickup_borough").orderBy(unix_date("pickup_date"))
    month_window = Window.partitionBy("pickup_borough", trunc("pickup_date", "month"))
    trips_week_before = F.sum("trips").over(day_window.rangeBetween(-7, -7))
    return daily.withColumns(
        {
            "trips_7d_avg": F.sum("trips").over(day_window.rangeBetween(-6, 0)) / 7,
            "trips_week_before": coalesce(trips_week_before, lit(0)),
            "revenue_month_to_date": F.sum("revenue").over(
                month_window.orderBy("pickup_date")
            ),
        }
    )


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Roll up revenue and fees: grand total (``depth`` 0), month (1), borough (2) and zone (3).

    A rollup expands each input row once per depth, so trips are pre-aggregated by zone and day.
    """
    levels = ("pickup_month", "pickup_borough", "pickup_zone")
    daily_totals = silver.groupBy(
        to_date("pickup_datetime").alias("day"), *levels[1:]
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("cbd_congestion_fee").alias("fee_total"),
    )
    sum_cols = ("trips", "total_revenue", "fee_total")
    grouped = daily_totals.withColumn("pickup_month", month_start("day")).rollup(
        *levels
    )
    rollup = grouped.agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        *(F.sum(name).alias(name) for name in sum_cols),
        count_distinct("day").alias("active_days"),
    )
    return rollup.select("depth", *levels, *sum_cols, "active_days")
