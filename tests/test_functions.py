"""Edge case tests for column expressions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from faremill.functions import clock, numbers
from faremill.functions.file_names import file_month, is_monthly_file
from faremill.session import create_small_df

EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 10),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 10, 6, 2, 15),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1582, 10, 10, 12, 0),
]


def evaluate(spark, values, data_type, expression) -> list:
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_calendar_matches_python(spark, times):
    cases = [
        (
            clock.epoch_minute("x"),
            lambda t: (t - datetime(1970, 1, 1)) // timedelta(minutes=1),
        ),
        (clock.weekday_name("x"), lambda t: t.strftime("%A")),
        (clock.hour_of_week("x"), lambda t: t.weekday() * 24 + t.hour),
        (clock.hour_start("x"), lambda t: t.replace(minute=0, second=0, microsecond=0)),
        (clock.month_start("x"), lambda t: datetime(t.year, t.month, 1)),
        (
            clock.get_era(col("x"), date(2025, 1, 1)),
            lambda t: ["before", "after"][t.year >= 2025],
        ),
    ]
    for expression, reference_fn in cases:
        assert evaluate(spark, times, "timestamp_ntz", expression) == list(
            map(reference_fn, times)
        )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_calendar_ignores_the_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    assert_calendar_matches_python(spark, EDGE_CASE_TIMESTAMPS)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(times=st.lists(st.datetimes(), min_size=40, max_size=40))
def test_calendar_matches_python_for_arbitrary_timestamps(spark, times):
    assert_calendar_matches_python(spark, times)


def test_year_before_clamps_leap_day_to_february_28():
    assert clock.year_before(date(2024, 2, 29)) == date(2023, 2, 28)
    assert clock.year_before(date(2025, 3, 31)) == date(2024, 3, 31)


def test_rounding_uses_binary_floating_point_value(spark):
    midpoints = [1.005, 0.285, 2.675, -0.125]
    rounded = evaluate(spark, midpoints, "double", numbers.round_binary(col("x"), 2))
    assert rounded == [1.0, 0.28, 2.68, -0.13]


def test_percent_change_formatting(spark):
    formatted_change = numbers.format_signed_percent(
        numbers.percent_change(col("x"), lit(7682980.0))
    )
    assert evaluate(
        spark, [8606791.0, 7682980.0, 0.0, None], "double", formatted_change
    ) == [
        "-10.7%",
        "+0.0%",
        None,
        None,
    ]


def aggregate_sum_and_mean(spark, values, num_partitions):
    df = create_small_df(spark, [(value,) for value in values], "x double").repartition(
        num_partitions
    )
    partials_df = df.groupBy(spark_partition_id()).agg(
        numbers.exact_sum_and_count("x").alias("x")
    )
    merged_df = partials_df.agg(numbers.merge_sums_and_counts("x").alias("x"))
    return tuple(merged_df.agg(numbers.tally_sum("x"), numbers.tally_mean("x")).first())


def test_sum_and_mean_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    amounts = [rng.randrange(-5000, 90000) / 100 for _ in range(3000)]
    total = float(sum(Decimal(str(amount)) for amount in amounts))
    for num_partitions in (1, 7):
        assert aggregate_sum_and_mean(spark, [*amounts, None], num_partitions) == (
            total,
            total / len(amounts),
        )


def test_sum_and_mean_handle_large_non_finite_and_null_values(spark):
    assert aggregate_sum_and_mean(spark, [1e30, 1.0], 2)[0] == 1e30
    assert aggregate_sum_and_mean(spark, [math.inf, 1.0], 2)[0] == math.inf
    assert math.isnan(aggregate_sum_and_mean(spark, [math.nan, 1.0], 2)[1])
    assert aggregate_sum_and_mean(spark, [None], 2) == (None, None)


def test_monthly_file_name_matching_and_parsing(spark):
    cases = {
        "yellow_tripdata_2025-02.parquet": (True, date(2025, 2, 1)),
        "yellow_tripdata_2025-13.parquet": (True, None),
        "yellow_tripdata_.parquet": (True, None),
        "yellow_tripdata_2025-02.parquet.tmp": (False, None),
        "yellow_tripdata_2025-02.parquet\n": (False, None),
        "yellowXtripdata_2025-02.parquet": (False, date(2025, 2, 1)),
        "YELLOW_TRIPDATA_2025-02.PARQUET": (False, None),
    }
    matches = evaluate(spark, cases, "string", is_monthly_file("x", "yellow_tripdata_"))
    months = evaluate(spark, cases, "string", file_month("x"))
    assert list(zip(matches, months, strict=True)) == list(cases.values())
