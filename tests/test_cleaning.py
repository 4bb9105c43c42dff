"""Tests for trip validation rules and enrichment."""

from __future__ import annotations

from datetime import date, datetime

from faremill import Settings
from faremill.operators import checks, cleaning
from tests.made_up import POST_FEE_PICKUP, NAN, generate_random_trips, make_trip


def make_trip_between(start: str, end: str) -> dict:
    return make_trip(start, tpep_dropoff_datetime=datetime.fromisoformat(end))


# Pairs of (record, comma-separated names of the rules it violates).
BOUNDARY_CASES = [
    (make_trip(), ""),
    (make_trip(fare_amount=0.0), "fare"),
    (make_trip(fare_amount=None), "fare"),
    (make_trip(fare_amount=NAN), ""),
    (make_trip(total_amount=0.0), "total"),
    (make_trip(fare_amount=-1.0, total_amount=-1.0), "fare,total"),
    (make_trip(trip_distance=0.0), "distance_low"),
    (make_trip(trip_distance=0.01), ""),
    (make_trip(trip_distance=99.99), ""),
    (make_trip(trip_distance=100.0), "distance_high"),
    (make_trip(trip_distance=NAN), "distance_high"),
    (make_trip(trip_distance=None), "distance_low,distance_high"),
    (make_trip(passenger_count=None), "passengers"),
    (make_trip(passenger_count=0), "passengers"),
    (make_trip(passenger_count=1.5), ""),
    (make_trip(passenger_count=6), ""),
    (make_trip(passenger_count=7), "passengers"),
    (make_trip(minutes=0), "time_order,duration"),
    (make_trip(tpep_pickup_datetime=None), "time_order,duration"),
    (make_trip_between("2024-12-10 08:00:59", "2024-12-10 08:01:01"), ""),
    (make_trip_between("2024-12-10 08:00:01", "2024-12-10 08:00:59"), "duration"),
    (make_trip(minutes=1440), ""),
    (make_trip_between("2024-12-10 08:00:30", "2024-12-11 08:01:10"), "duration"),
    (make_trip(tip_amount=None, tolls_amount=-1.0, route=(None, None)), ""),
]


def test_every_row_is_either_kept_or_rejected_with_its_reasons(raw_of):
    raw = raw_of(
        [
            record | {"vendorid": case_id}
            for case_id, (record, _) in enumerate(BOUNDARY_CASES)
        ]
    )
    valid_rows = [(row.vendor_id, "") for row in cleaning.clean_trips(raw).collect()]
    rejected_rows = [
        (row.vendorid, row.failed_rules)
        for row in cleaning.get_rejected_rows(raw).collect()
    ]
    assert sorted(valid_rows + rejected_rows) == list(
        enumerate(rules for _, rules in BOUNDARY_CASES)
    )


def test_trip_in_dst_gap_preserves_wall_clock_time(silver_of):
    (row,) = silver_of(
        [make_trip_between("2025-03-09 02:30:10", "2025-03-09 03:10")]
    ).collect()
    assert (row.trip_duration_min, row.pickup_hour, row.pickup_day_of_week) == (
        40,
        2,
        "Sunday",
    )
    assert row.pickup_month == datetime(2025, 3, 1)


def test_era_is_derived_from_pickup_time_not_source_file(raw_of):
    source_file = "yellow_tripdata_2025-01.parquet"
    raw = raw_of(
        [
            make_trip(t, source_file=source_file)
            for t in ("2024-12-31 23:59:59.999999", "2025-01-01")
        ]
    )

    def get_eras(settings):
        trips = cleaning.clean_trips(raw, settings).orderBy("pickup_datetime")
        return [row.congestion_era for row in trips.collect()]

    assert get_eras(Settings()) == ["before", "after"]
    assert get_eras(Settings(fee_start=date(2025, 1, 5))) == ["before", "before"]


def test_missing_fee_defaults_to_zero_and_null_surcharge_is_preserved(raw_of, zones):
    raw = raw_of([make_trip(congestion_surcharge=None)]).drop("cbd_congestion_fee")
    silver = cleaning.silver_trips(raw, zones)
    assert len(silver.columns) == 24
    assert tuple(
        silver.select("cbd_congestion_fee", "congestion_surcharge").first()
    ) == (0.0, None)


def test_zone_join_keeps_trips_with_unmatched_locations(silver_of):
    rows = silver_of(
        [make_trip(POST_FEE_PICKUP, route=(99, 3)), make_trip(route=(7, None))]
    ).collect()
    assert {(r.pickup_borough, r.pickup_zone, r.dropoff_borough) for r in rows} == {
        (None, None, "Queens"),
        ("Manhattan ", 'Quay, "Old" 灯台', None),
    }


def test_duplicate_location_id_causes_join_fanout(raw_of, zones):
    duplicated_zones = zones.union(zones.filter("locationid = 1"))
    assert (
        cleaning.silver_trips(
            raw_of([make_trip(), make_trip(route=(1, 1))]), duplicated_zones
        ).count()
        == 2 + 4
    )


def test_silver_has_no_violations_on_random_input(silver_of):
    silver = silver_of(
        generate_random_trips(["2024-12", "2025-01"], 2000, seed=7, damage=0.15)
    )
    counts = checks.violation_counts(silver, checks.TRIP_VIOLATION_CONDITIONS).collect()
    assert all(row.passed and row.total_rows > 500 for row in counts)
