"""Fee impact analysis: where and when the headline change occurred, and how much the fee explains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from faremill.columns import ERA, ERAS, ROUTE_COLUMNS
from faremill.functions.clock import picked_up_between, year_before
from faremill.functions.numbers import percent_change
from faremill.operators.ranks import build_rank_order
from faremill.operators.reports import ROUTE_KEYS, in_fee_borough
from faremill.settings import DEFAULTS, Settings


def aggregate_per_era(name: str, agg_expr: str) -> list[Column]:
    """Apply a SQL aggregate to each era, aliased as ``<name>_before`` and ``<name>_after``."""
    return [
        expr(f"{agg_expr} FILTER (WHERE {ERA} = '{era}') AS {name}_{era}")
        for era in ERAS
    ]


def seasonally_adjusted_impact(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Divide the headline after/before ratio by the ratio for the same months a year earlier.

    ``silver`` must cover both years. Always returns one row per metric.
    """
    before = (settings.study_start, settings.fee_start)
    after = (settings.fee_start, settings.study_end)
    periods = {
        "prior_before": picked_up_between(*map(year_before, before)),
        "prior_after": picked_up_between(*map(year_before, after)),
        "current_before": picked_up_between(*before),
        "current_after": picked_up_between(*after),
    }
    metrics = {
        "trips": "count(*)",
        "avg_fare": "avg(fare_amount)",
        "avg_distance": "avg(trip_distance)",
        "avg_duration_min": "avg(trip_duration_min)",
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *(
                expr(f"double({agg_expr} FILTER (WHERE {period})) AS {period}")
                for period in periods
            ),
        )
        for metric, agg_expr in metrics.items()
    ]
    in_range = picked_up_between(year_before(settings.study_start), settings.study_end)
    trips = silver.filter(in_fee_borough(settings) & in_range).withColumns(periods)
    return (
        trips.agg(array(metric_structs).alias("rows"))
        .select(inline("rows"))
        .withColumn("raw_ratio", try_divide("current_after", "current_before"))
        .withColumn("seasonal_ratio", try_divide("prior_after", "prior_before"))
        .withColumn("adjusted_ratio", try_divide("raw_ratio", "seasonal_ratio"))
    )


def cutoff_sweep(
    silver: DataFrame, settings: Settings = DEFAULTS, window_days: int = 28
) -> DataFrame:
    """Run the before/after comparison for every date with ``window_days`` of the study on each side.

    If the fee caused the change, its actual start date should stand out among these placebo dates.
    """
    first_day = settings.study_start
    last_day = settings.study_end - timedelta(days=1)
    trips = silver.filter(
        in_fee_borough(settings) & picked_up_between(first_day, settings.study_end)
    )
    daily = trips.groupBy(to_date("pickup_datetime").alias("cutoff_date")).agg(
        count("*").alias("trips"), F.sum("trip_duration_min").alias("minutes")
    )
    calendar = silver.sparkSession.range(1).select(
        explode(sequence(lit(first_day), lit(last_day))).alias("cutoff_date")
    )
    # The unpartitioned window is safe: it has one row per study day, regardless of trip volume.
    date_window = Window.orderBy("cutoff_date")
    windows = {
        "before": date_window.rowsBetween(-window_days, -1),
        "after": date_window.rowsBetween(0, window_days - 1),
    }
    cutoff_stats = (
        calendar.join(daily, "cutoff_date", "left")
        .fillna(0)
        .select(
            "cutoff_date",
            *(
                F.sum("trips").over(window).alias(f"trips_{era}")
                for era, window in windows.items()
            ),
            *(
                try_divide(
                    F.sum("minutes").over(window), F.sum("trips").over(window)
                ).alias(f"avg_duration_{era}")
                for era, window in windows.items()
            ),
        )
    )
    margin = timedelta(days=window_days)
    valid_cutoffs = cutoff_stats.filter(
        col("cutoff_date").between(first_day + margin, settings.study_end - margin)
    )
    return valid_cutoffs.withColumn(
        "duration_ratio", expr("avg_duration_after / avg_duration_before")
    )


def compare_eras_by_zone(silver: DataFrame) -> DataFrame:
    """Compare trip count, mean fare and speed between eras for each pickup zone."""
    zones = silver.groupBy("pickup_borough", "pickup_zone").agg(
        *aggregate_per_era("trips", "count(*)"),
        *aggregate_per_era("avg_fare", "avg(fare_amount)"),
        *aggregate_per_era("miles", "sum(trip_distance)"),
        *aggregate_per_era("minutes", "sum(trip_duration_min)"),
    )
    return zones.select(
        "pickup_borough",
        "pickup_zone",
        "trips_before",
        "trips_after",
        percent_change(zones.trips_before, zones.trips_after).alias("trips_pct_change"),
        "avg_fare_before",
        "avg_fare_after",
        *(expr(f"60 * miles_{era} / minutes_{era} AS speed_mph_{era}") for era in ERAS),
    )


def compare_route_ranks(silver: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each borough's top routes from either era, with their actual rank in both eras.

    Ranking runs on one row per zone pair, so its input is bounded by the zone lookup, not trip volume.
    """
    keys = ["pickup_borough", *ROUTE_KEYS]
    routes = (
        silver.dropna(subset=keys)
        .groupBy(keys)
        .agg(*aggregate_per_era("trips", "count(*)"))
    )

    def rank_by(count_col: str) -> Column:
        window = Window.partitionBy("pickup_borough").orderBy(
            build_rank_order(count_col, ROUTE_KEYS)
        )
        return when(col(count_col) > 0, row_number().over(window).cast("bigint"))

    ranked = routes.withColumns(
        {f"place_{era}": rank_by(f"trips_{era}") for era in ERAS}
    )
    return ranked.filter(least("place_before", "place_after") <= settings.top_routes)


def decompose_duration_change(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of mean durations, weighted by each era's mix of routes and pickup hours.

    Any change that remains at a constant mix reflects traffic speed rather than trip length.
    """
    trips = silver.filter(in_fee_borough(settings)).filter(
        "dropoff_location_id IS NOT NULL"
    )
    route_hour_stats = trips.groupBy(*ROUTE_COLUMNS, "pickup_hour").agg(
        *aggregate_per_era("n", "count(*)"),
        *aggregate_per_era("mean", "avg(trip_duration_min)"),
    )

    def weighted_mean(era: str, weight_era: str) -> Column:
        return expr(f"sum(mean_{era} * n_{weight_era}) / sum(n_{weight_era})")

    return route_hour_stats.filter("n_before > 0 AND n_after > 0").agg(
        count("*").alias("cells"),
        *(expr(f"coalesce(sum(n_{era}), 0) AS trips_{era}") for era in ERAS),
        weighted_mean("before", weight_era="before").alias("avg_before"),
        weighted_mean("after", weight_era="after").alias("avg_after"),
        weighted_mean("after", weight_era="before").alias("after_at_before_mix"),
        weighted_mean("before", weight_era="after").alias("before_at_after_mix"),
    )


def fee_flows(silver: DataFrame) -> DataFrame:
    """Aggregate trips, charged trips and fees per era and pickup/dropoff borough pair."""
    keys = (ERA, "pickup_borough", "dropoff_borough")
    flows = silver.groupBy(*keys).agg(
        count("*").alias("trips"),
        expr("count_if(cbd_congestion_fee > 0) AS charged_trips"),
        F.sum("cbd_congestion_fee").alias("fee_total"),
    )
    return flows.selectExpr(
        *keys,
        "trips",
        f"trips / sum(trips) OVER (PARTITION BY {ERA}, pickup_borough) AS share_of_origin",
        "charged_trips",
        "fee_total",
    )
