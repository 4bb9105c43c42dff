"""Traffic load, measured as the number of concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, to_date

from faremill.functions.clock import epoch_minute
from faremill.operators.joins import broadcast_if_small, join_null_safe
from faremill.sources.scratch import materialize

MINUTE_KEYS = ["pickup_borough", "minute"]
MINUTES_PER_DAY = 1440


def concurrent_trips(silver: DataFrame) -> DataFrame:
    """Compute peak concurrent trips, peak time and cab hours per pickup borough and day.

    Concurrency is a running sum of +1 at each trip start and -1 at each trip end. To avoid sorting
    all events, a first pass aggregates them by minute, giving the concurrency at each minute
    boundary and an upper bound within each minute. A second pass computes exact concurrency only
    for minutes whose upper bound reaches the day's highest minute-boundary value.
    """
    events = _build_trip_events(silver)
    candidates = materialize(_find_peak_candidate_minutes(events))
    candidate_events = join_null_safe(
        events,
        broadcast_if_small(candidates.select(MINUTE_KEYS)),
        MINUTE_KEYS,
        "left_semi",
    )
    changes = candidate_events.groupBy(*MINUTE_KEYS, "moment").agg(
        F.sum("change").alias("change")
    )
    running_sum = F.sum("change").over(
        Window.partitionBy(MINUTE_KEYS).orderBy("moment")
    )
    timeline = join_null_safe(
        changes.withColumn("rise", running_sum), candidates, MINUTE_KEYS
    )
    return timeline.groupBy("pickup_borough", to_date("moment").alias("trip_date")).agg(
        expr("max(opening + rise) AS peak_trips"),
        expr("min_by(moment, struct(-(opening + rise), moment)) AS peak_at"),
        F.max("cab_hours").alias("cab_hours"),
    )


def _build_trip_events(silver: DataFrame) -> DataFrame:
    """Explode trips into start (+1) and end (-1) events.

    The running sum resets daily, so a trip that spans midnight gets another start event at
    midnight. Valid trips are too short to span two midnights.
    """
    midnight = "CAST(date(dropoff_datetime) AS timestamp_ntz)"
    events = silver.selectExpr(
        "pickup_borough",
        f"""posexplode(array(
            pickup_datetime,
            IF(pickup_datetime < {midnight} AND {midnight} < dropoff_datetime, {midnight}, NULL),
            IF({midnight} < dropoff_datetime, dropoff_datetime, NULL))) AS (kind, moment)""",
    )
    return events.filter("moment IS NOT NULL").select(
        "pickup_borough",
        epoch_minute("moment").alias("minute"),
        "moment",
        expr("IF(kind = 2, -1, 1) AS change"),
    )


def _find_peak_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return candidate peak minutes with their ``opening`` concurrency and daily ``cab_hours``."""
    per_minute = events.groupBy(MINUTE_KEYS).agg(
        F.sum("change").alias("change"),
        expr("count_if(change > 0) AS starts"),
        expr("sum(change * double(extract(SECOND FROM moment))) AS seconds_late"),
    )
    day_window = Window.partitionBy(
        "pickup_borough", floor(col("minute") / MINUTES_PER_DAY)
    )
    # Weight each change by the seconds remaining in the day.
    cab_seconds = expr(
        f"change * ({MINUTES_PER_DAY} - pmod(minute, {MINUTES_PER_DAY})) * 60 - seconds_late"
    )
    running = per_minute.withColumn(
        "closing", F.sum("change").over(day_window.orderBy("minute"))
    )
    minute_stats = running.withColumns(
        {
            "opening": expr("closing - change"),
            "best_closing": F.max("closing").over(day_window),
            "cab_hours": F.sum(cab_seconds).over(day_window) / 3600,
        }
    )
    candidates = minute_stats.filter("starts > 0 AND opening + starts >= best_closing")
    return candidates.select(*MINUTE_KEYS, "opening", "cab_hours")
