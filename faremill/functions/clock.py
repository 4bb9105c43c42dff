"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` all convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS_PER_WEEK = 168


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> Column:
    """Return the current UTC time in whole seconds as a literal, stable across task retries."""
    return timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None, microsecond=0))


def epoch_minute(ts_col: str) -> Column:
    """Return the number of minutes since 1970-01-01 00:00, rounded down."""
    # unix_timestamp is a plain division here, several times cheaper than extracting calendar fields.
    # It truncates fractional seconds toward zero, so pre-epoch timestamps use calendar fields.
    return expr(
        f"""IF({ts_col} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({ts_col}) DIV 60,
               unix_date(date({ts_col})) * 1440L + hour({ts_col}) * 60 + minute({ts_col}))"""
    )


def minute_diff(start: str, end: str) -> Column:
    """Count the minute boundaries between two timestamps: 08:00:59 to 08:01:01 gives 1."""
    return epoch_minute(end) - epoch_minute(start)


def weekday_name(ts_col: str) -> Column:
    """Return the full English weekday name."""
    names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return expr(f"elt(weekday(date({ts_col})) + 1, {names})")


def hour_of_week(ts_col: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return expr(f"weekday(date({ts_col})) * 24 + hour({ts_col})")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return expr(
        f"CAST(date({ts_col}) AS timestamp_ntz) + INTERVAL 1 HOUR * hour({ts_col})"
    )


def month_start(ts_col: str) -> Column:
    """Truncate a timestamp to the start of the month."""
    return expr(f"CAST(trunc(date({ts_col}), 'month') AS timestamp_ntz)")


def get_era(ts_col: Column, fee_start: date) -> Column:
    """Return ``after`` for timestamps on or after ``fee_start``, and ``before`` if earlier or null."""
    return when(ts_col >= timestamp_ntz_literal(fee_start), "after").otherwise("before")


def year_before(day: date) -> date:
    """Return the same date one year earlier, mapping February 29 to February 28."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)


def picked_up_between(start: date, end: date) -> Column:
    """Check whether the pickup time is between ``start`` (inclusive) and ``end`` (exclusive)."""
    pickup = col("pickup_datetime")
    return (pickup >= timestamp_ntz_literal(start)) & (
        pickup < timestamp_ntz_literal(end)
    )
