"""Tests for the passing and failing cases of each data quality check."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from faremill import Settings
from faremill.operators import checks, reports
from tests.made_up import POST_FEE_PICKUP, file_name, make_trip


def get_failed_checks(report) -> set[str]:
    return {row.check_name for row in report.collect() if not row.passed}


def test_bronze_checks(raw_of):
    bronze = raw_of([make_trip()])
    january_files = [file_name("2025-01")]
    no_fee_df = bronze.drop("cbd_congestion_fee")
    january_no_fee_df = raw_of([make_trip(POST_FEE_PICKUP)]).drop("cbd_congestion_fee")
    assert get_failed_checks(checks.run_bronze_checks(bronze, january_files)) == set()
    assert (
        get_failed_checks(checks.run_bronze_checks(no_fee_df, [file_name("2024-12")]))
        == set()
    )
    assert get_failed_checks(checks.run_bronze_checks(no_fee_df, january_files)) == {
        "bronze_schema_evolved"
    }
    assert get_failed_checks(checks.run_bronze_checks(january_no_fee_df)) == {
        "bronze_schema_evolved"
    }
    assert get_failed_checks(checks.run_bronze_checks(bronze.limit(0))) == {
        "bronze_not_empty"
    }


@pytest.mark.parametrize(
    ("column", "value", "check"),
    [
        ("fare_amount", "0", "silver_no_negative_fares"),
        ("total_amount", "-1", "silver_no_negative_fares"),
        ("trip_duration_min", "0", "silver_valid_durations"),
        ("trip_duration_min", "1441", "silver_valid_durations"),
        ("trip_distance", "100", "silver_values_in_range"),
        ("passenger_count", "7", "silver_values_in_range"),
        ("dropoff_datetime", "pickup_datetime", "silver_values_in_range"),
        ("fare_amount", "double(NULL)", "silver_no_null_keys"),
        ("congestion_era", "string(NULL)", "silver_no_null_keys"),
        ("pickup_borough", "string(NULL)", "silver_zones_resolved"),
        ("trip_distance", "double(NULL)", None),
        ("dropoff_borough", "string(NULL)", None),
    ],
)
def test_invalid_value_fails_only_the_expected_check(
    raw_of, silver_of, column, value, check
):
    modified_df = silver_of([make_trip()]).withColumn(column, expr(value))
    assert get_failed_checks(
        checks.run_silver_checks(modified_df, raw_of([make_trip()]))
    ) == {check} - {None}


@pytest.mark.parametrize(
    ("kept", "raw", "passes"),
    [(7, 10, True), (10, 10, True), (11, 10, False), (69999, 100000, False)],
)
def test_removed_share_comparison_is_unrounded_and_inclusive(
    spark, silver_of, kept, raw, passes
):
    silver = silver_of([make_trip()]).withColumn(
        "copy", explode(sequence(lit(1), lit(kept)))
    )
    report = checks.run_silver_checks(silver, spark.range(raw))
    assert get_failed_checks(report) == (
        set() if passes else {"silver_reconciles_with_bronze"}
    )


def test_unmatched_share_threshold_is_inclusive_and_configurable(spark, silver_of):
    silver = silver_of([make_trip()] * 99 + [make_trip(route=(8, 1))])
    bronze = spark.range(100)
    assert get_failed_checks(checks.run_silver_checks(silver, bronze)) == set()
    strict_report = checks.run_silver_checks(
        silver, bronze, Settings(max_unmatched_share=0.009)
    )
    assert get_failed_checks(strict_report) == {"silver_zones_resolved"}


def test_gold_checks(silver_of):
    silver = silver_of([make_trip(), make_trip(POST_FEE_PICKUP)])
    demand, impact = (
        reports.report(name, silver)
        for name in (reports.DEMAND_REPORT, reports.IMPACT_REPORT)
    )
    assert get_failed_checks(checks.run_gold_checks(demand, impact, silver)) == set()
    assert get_failed_checks(
        checks.run_gold_checks(demand.limit(0), impact.limit(1), silver)
    ) == {
        "gold_demand_reconciles_with_silver",
        "gold_congestion_impact_has_both_eras",
    }


def test_violation_counts_with_custom_conditions(raw_of):
    raw = raw_of([make_trip(tip_amount=-1.0), make_trip(tip_amount=None), make_trip()])
    counts = checks.violation_counts(
        raw, {"it's negative": "tip_amount < 0", "never": "false"}
    )
    assert counts.collect() == [("it's negative", 1, 3, False), ("never", 0, 3, True)]
    with pytest.raises(ValueError):
        checks.violation_counts(raw, {})
