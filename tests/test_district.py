"""Tests for inferring the congestion district from fees and detecting injected effects and billing errors."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from faremill.operators import district
from faremill.queries import analyses
from faremill.session import create_small_df
from faremill.sources.raw import TripArchive
from tests.compare import assert_same_rows
from tests.made_up import POST_FEE_PICKUP, make_trip, write_archive


def make_zero_fee_trip(pickup, route, **overrides) -> dict:
    return make_trip(pickup, route=route, cbd_congestion_fee=0.0, **overrides)


def test_district_membership_is_null_for_locations_with_few_trips(silver_of):
    district_trips = [
        make_trip(POST_FEE_PICKUP, route=route)
        for route in [(1, 1), (1, 3), (3, 1)] * 5 + [(4, 1)] * 3
    ]
    uncharged_trips = [make_zero_fee_trip(POST_FEE_PICKUP, (3, 3))] * 5 + [
        make_zero_fee_trip(POST_FEE_PICKUP, (None, 3)),
        make_trip(route=(1, 9)),
    ]
    assert_same_rows(
        district.infer_district(silver_of(district_trips + uncharged_trips)),
        [(1, 18, 18, 18, True), (3, 16, 16, 10, False), (4, 3, 3, 3, None)],
    )


def test_audit_does_not_flag_trips_with_unknown_liability(spark, silver_of):
    official_district = create_small_df(spark, [(1,), (1,), (None,)], "locationid long")
    correctly_billed = [
        make_trip(POST_FEE_PICKUP, route=(1, 3)),
        make_zero_fee_trip(POST_FEE_PICKUP, (3, 3)),
    ]
    incorrectly_billed = [
        make_zero_fee_trip(POST_FEE_PICKUP, (3, 1)),
        make_zero_fee_trip(POST_FEE_PICKUP, (1, None)),
        make_trip(POST_FEE_PICKUP, route=(3, 4)),
    ]
    unknown_liability = [
        make_zero_fee_trip(POST_FEE_PICKUP, (3, None)),
        make_trip(POST_FEE_PICKUP, route=(None, 3)),
    ]
    liability_df = district.with_liability(
        silver_of(correctly_billed + incorrectly_billed + unknown_liability),
        official_district,
    )
    expected = (1, datetime(2025, 1, 1), 7, 3, 2, 1, 2.25, 1.5)
    assert_same_rows(district.collection_audit(liability_df), [expected])


@pytest.mark.parametrize("published", [True, False])
def test_non_billing_vendor_is_flagged_without_affecting_inferred_district(
    spark, tmp_path, monkeypatch, published
):
    compliant_trips = [make_trip(POST_FEE_PICKUP, route=(1, 3))] * 10 + [
        make_zero_fee_trip(POST_FEE_PICKUP, (3, 3))
    ] * 10
    compliant_trips += [make_trip(POST_FEE_PICKUP, route=(5, 3))]
    faulty_vendor_trips = [
        make_zero_fee_trip(POST_FEE_PICKUP, route, vendorid=2)
        for route in [(1, 3)] * 30 + [(3, 3)] * 4
    ]
    pre_fee_trips = [make_trip("2024-12-28", route=route) for route in ((1, 3), (3, 3))]
    archive_dir = write_archive(
        tmp_path,
        {
            "trips_2024": pre_fee_trips,
            "trips_2025": compliant_trips + faulty_vendor_trips,
        },
    )
    if not published:
        monkeypatch.setattr(TripArchive, "district", lambda archive: None)

    inferred_district = analyses.fee_district(spark, archive_dir).select(
        "location_id", "in_district"
    )
    assert dict(inferred_district.collect()) == {1: True, 3: False, 5: None}
    audit = analyses.fee_collection_audit(spark, archive_dir)
    billing_errors = audit.select("vendor_id", "unbilled_trips", "overbilled_trips")
    assert_same_rows(billing_errors, [(1, 0, 0), (2, 30, 0)])
    assert all(
        row.trips_effect
        for row in analyses.fee_event_study(spark, archive_dir).collect()
    )


def test_event_study_separates_injected_effect_from_seasonality(silver_of):
    records = []
    for week, seasonal_factor in {-2: 3, -1: 4, 0: 1, 1: 2}.items():
        pickup = datetime(2025, 1, 1, 12) + timedelta(weeks=week)
        count, minutes = (
            (10, 5 * seasonal_factor) if week < 0 else (9, 4 * seasonal_factor)
        )
        records += [make_trip(pickup, minutes, route=(1, 1))] * count * seasonal_factor
        records += (
            [make_zero_fee_trip(pickup, (3, 4), minutes=3 * seasonal_factor)]
            * 3
            * seasonal_factor
        )
    weekly_effects = district.event_study(district.with_liability(silver_of(records)))
    assert_same_rows(
        weekly_effects.select("week", "trips_effect", "speed_effect"),
        [(-2, 1.0, 1.0), (-1, 1.0, 1.0), (0, 0.9, 1.25), (1, 0.9, 1.25)],
    )
