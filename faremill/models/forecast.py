"""Multi-week forecasts of hourly pickups per location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from faremill.functions.clock import HOURS_PER_WEEK, timestamp_ntz_literal
from faremill.sources.scratch import materialize

LOCATION = "pickup_location_id"
HALF_LIFE_WEEKS = 12
LEVEL_WEEKS = 4
# Trip counts at which a location's own data has the same weight as the citywide prior.
HOUR_PRIOR_TRIPS = 50
WEEKDAY_PRIOR_TRIPS = 200


def forecast_demand(trips: DataFrame, start: date, weeks: int = 2) -> DataFrame:
    """Return forecast and actual hourly pickups per location for ``weeks`` weeks from ``start``.

    The forecast uses only pickups before ``start``. Locations with no such history are omitted.
    """
    hours_ahead = f"datediff(date(pickup_datetime), DATE '{start}') * 24L + pickup_hour"
    valid_trips = trips.filter(f"{LOCATION} IS NOT NULL")
    hourly = materialize(
        valid_trips.groupBy(LOCATION, expr(hours_ahead).alias("ahead")).count()
    )

    repeat_weekly = f"explode(sequence(hour, {weeks * HOURS_PER_WEEK - 1}, {HOURS_PER_WEEK})) AS ahead"
    forecast = _forecast_weekly_profile(hourly.filter("ahead < 0")).selectExpr(
        "*", repeat_weekly
    )
    return forecast.join(
        hourly.filter("ahead >= 0"), [LOCATION, "ahead"], "left"
    ).select(
        LOCATION,
        (timestamp_ntz_literal(start) + expr("INTERVAL 1 HOUR * ahead")).alias(
            "hour_start"
        ),
        expr("coalesce(count, 0) AS actual_trips"),
        "forecast_trips",
    )


def _forecast_weekly_profile(history: DataFrame) -> DataFrame:
    """Compute ``forecast_trips`` for each location and ``hour`` of the week after the history.

    The forecast is the product of recent citywide weekly volume, the location's share of it, the
    location's hour-of-day share and the day-of-week share at that hour. Older weeks decay
    exponentially, and the last two shares shrink toward citywide values for low-volume locations.
    """
    with_age = history.selectExpr(
        LOCATION,
        "count",
        f"pmod(ahead, {HOURS_PER_WEEK}) AS hour",
        f"(-ahead - 1) DIV {HOURS_PER_WEEK} AS age",
    )
    decayed_sum = expr(
        f"sum(count * pow(0.5, least(age / {HALF_LIFE_WEEKS}, 100))) AS weight"
    )
    location_hours = with_age.groupBy(LOCATION, "hour").agg(decayed_sum)

    recent = f"FILTER (WHERE age < {LEVEL_WEEKS})"
    city_hours = with_age.groupBy("hour").agg(
        decayed_sum,
        expr(f"sum(count) {recent} AS recent"),
        expr(f"max(age + 1) {recent} AS weeks"),
    )
    city_hour_total = "sum(weight) OVER (PARTITION BY hour % 24)"
    city_profile = city_hours.selectExpr(
        "hour",
        "sum(recent) OVER () / max(weeks) OVER () / sum(weight) OVER () AS trips_per_weight",
        f"{city_hour_total} / sum(weight) OVER () AS hour_share",
        f"weight / {city_hour_total} AS weekday_share",
    )

    locations = history.select(LOCATION).distinct()
    grid = locations.selectExpr(
        "*", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS hour"
    )
    cells = grid.join(location_hours, [LOCATION, "hour"], "left").fillna(
        {"weight": 0.0}
    )
    weight = col("weight")
    week_total = F.sum(weight).over(Window.partitionBy(LOCATION))
    hour_total = F.sum(weight).over(Window.partitionBy(LOCATION, col("hour") % 24))
    hour_share = (hour_total + HOUR_PRIOR_TRIPS * col("hour_share")) / (
        week_total + HOUR_PRIOR_TRIPS
    )
    weekday_share = (weight + WEEKDAY_PRIOR_TRIPS * col("weekday_share")) / (
        hour_total + WEEKDAY_PRIOR_TRIPS
    )
    expected_trips = col("trips_per_weight") * week_total * hour_share * weekday_share
    # Safe to broadcast: the citywide profile has at most 168 rows.
    return cells.join(broadcast(city_profile), "hour", "left").select(
        LOCATION, "hour", coalesce(expected_trips, lit(0.0)).alias("forecast_trips")
    )
