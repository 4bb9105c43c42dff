"""Analysis of the congestion fee district, either as published or as inferred from charged fees.

The headline report uses a whole borough as a proxy for the district. These operators use the trips
that are actually liable: those with a pickup or dropoff inside the district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    nullif,
    to_date,
    try_divide,
    when,
)

from faremill.columns import ERA, ROUTE_COLUMNS
from faremill.functions.clock import picked_up_between
from faremill.operators.cleaning import FEE_COLUMN
from faremill.operators.joins import materialize_lookup, join_null_safe
from faremill.settings import DEFAULTS, Settings

IS_CHARGED = f"{FEE_COLUMN} > 0"
IS_POST_FEE = f"{ERA} = 'after'"
VENDOR_DAY_KEY = ("vendor_id", "day")


def infer_district(
    trips: DataFrame, min_share: float = 0.9, min_trips: int = 8
) -> DataFrame:
    """Count post-fee and charged trips per pickup or dropoff location, and infer ``in_district``.

    A trip counts toward ``telling_trips`` only if its vendor billed the fee at least once that day,
    so a vendor's billing outage cannot cause false negatives. A location is in the district if at
    least ``min_share`` of those trips were charged, and unknown (null) below ``min_trips`` of them.
    """
    post_fee = trips.filter(IS_POST_FEE).withColumn("day", to_date("pickup_datetime"))
    billing_days = (
        post_fee.filter(IS_CHARGED)
        .select(*VENDOR_DAY_KEY, lit(True).alias("telling"))
        .distinct()
    )
    endpoints = join_null_safe(
        post_fee, materialize_lookup(billing_days), VENDOR_DAY_KEY, "left"
    ).withColumn(
        "location_id",
        explode(array(ROUTE_COLUMNS[0], nullif(ROUTE_COLUMNS[1], ROUTE_COLUMNS[0]))),
    )
    counts = endpoints.groupBy("location_id").agg(
        count("*").alias("trips"),
        count("telling").alias("telling_trips"),
        expr(f"count_if({IS_CHARGED}) AS charged_trips"),
    )
    charged_share = try_divide("charged_trips", "telling_trips")
    in_district = when(col("telling_trips") >= min_trips, charged_share >= min_share)
    return counts.filter("location_id IS NOT NULL").withColumn(
        "in_district", in_district
    )


def with_liability(
    trips: DataFrame, published_district: DataFrame | None = None
) -> DataFrame:
    """Add ``liable``: whether the pickup or dropoff is in the district, or null if undetermined.

    ``published_district`` lists the district by ``locationid``; all other locations are outside.
    If omitted, the district is inferred from ``trips``, and some locations may be unknown.
    """
    if published_district is None:
        locations = infer_district(trips).select("location_id", "in_district")
    else:
        locations = published_district.select(
            "locationid", lit(True).alias("in_district")
        ).distinct()
    locations = materialize_lookup(locations)
    flagged_trips = trips.withColumn("liable", lit(False))
    for location_col in ROUTE_COLUMNS:
        unmatched_default = when(
            lit(published_district is not None) & isnotnull(location_col), False
        )
        flagged_trips = (
            flagged_trips.join(
                locations.toDF("_listed", "_inside"),
                expr(f"{location_col} = _listed"),
                "left",
            )
            .withColumn(
                "liable", col("liable") | coalesce("_inside", unmatched_default)
            )
            .drop("_listed", "_inside")
        )
    return flagged_trips


def collection_audit(flagged_trips: DataFrame) -> DataFrame:
    """Count unbilled liable trips and billed non-liable trips per vendor and post-fee month.

    ``flagged_trips`` comes from :func:`with_liability`. ``missed_fees`` values the unbilled trips
    at the group's mean charged fee, and is null if the group never billed one.
    """
    vendor_months = flagged_trips.filter(IS_POST_FEE).groupBy(
        "vendor_id", "pickup_month"
    )
    unbilled_count = f"count_if(liable AND NOT {IS_CHARGED})"
    return vendor_months.agg(
        count("*").alias("trips"),
        expr("count_if(liable) AS liable_trips"),
        expr(f"{unbilled_count} AS unbilled_trips"),
        expr(f"count_if(NOT liable AND {IS_CHARGED}) AS overbilled_trips"),
        F.sum(FEE_COLUMN).alias("fee_total"),
        expr(
            f"{unbilled_count} * avg({FEE_COLUMN}) FILTER (WHERE {IS_CHARGED}) AS missed_fees"
        ),
    )


def event_study(flagged_trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare liable and non-liable trips for each study ``week``, relative to the fee start.

    ``flagged_trips`` comes from :func:`with_liability`. Each effect is the week's ratio between the
    two groups divided by their pre-fee ratio, which controls for seasonality: 0.9 means 10% lower.
    Pre-fee effects near 1 support the parallel trends assumption.
    """
    week = floor(datediff(to_date("pickup_datetime"), lit(settings.fee_start)) / 7)
    metrics = {"trips": "1", "miles": "trip_distance", "minutes": "trip_duration_min"}
    sum_exprs = {
        f"{group}_{name}": f"sum(IF({condition}, {value_expr}, 0))"
        for group, condition in (("liable", "liable"), ("other", "NOT liable"))
        for name, value_expr in metrics.items()
    }
    study_trips = flagged_trips.filter(
        picked_up_between(settings.study_start, settings.study_end)
    )
    weekly_totals = study_trips.groupBy(week.alias("week")).agg(
        *(expr(sum_expr).alias(name) for name, sum_expr in sum_exprs.items())
    )

    # The unpartitioned window is safe: it has one row per study week, regardless of trip volume.
    def build_effect_expr(metric: str) -> str:
        columns = (f"liable_{metric}", f"other_{metric}")
        baselines = (f"sum(IF(week < 0, {name}, 0)) OVER ()" for name in columns)
        return f"try_divide(try_divide({', '.join(columns)}), try_divide({', '.join(baselines)}))"

    return weekly_totals.selectExpr(
        "week",
        "liable_trips",
        "other_trips",
        f"{build_effect_expr('trips')} AS trips_effect",
        f"try_divide({build_effect_expr('miles')}, {build_effect_expr('minutes')}) AS speed_effect",
    )
