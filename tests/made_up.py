"""Synthetic trips, zones and files for the tests, many of them deliberately invalid."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NAN = float("nan")
TIMESTAMP_TYPE = pa.timestamp("us")

# Raw column -> (Arrow type, default value for a valid trip).
COLUMNS = {
    "vendorid": (pa.int64(), 1),
    "tpep_pickup_datetime": (TIMESTAMP_TYPE, None),
    "tpep_dropoff_datetime": (TIMESTAMP_TYPE, None),
    "passenger_count": (pa.float64(), 1),
    "trip_distance": (pa.float64(), 2.0),
    "rate_code": (pa.int64(), 1),
    "store_and_fwd_flag": (pa.string(), "N"),
    "pulocationid": (pa.int64(), 1),
    "dolocationid": (pa.int64(), 2),
    "payment_type": (pa.int64(), 1),
    "fare_amount": (pa.float64(), 15.0),
    "extra": (pa.float64(), 0.0),
    "tip_amount": (pa.float64(), 3.0),
    "tolls_amount": (pa.float64(), 0.0),
    "total_amount": (pa.float64(), 20.0),
    "congestion_surcharge": (pa.float64(), 2.5),
    "cbd_congestion_fee": (pa.float64(), None),
    "source_file": (pa.string(), None),
    "delivered_at": (TIMESTAMP_TYPE, None),
    "correction_note": (pa.string(), None),
}
DELIVERY_COLUMNS = ("delivered_at", "correction_note")
MISSING_COLUMNS_BY_TABLE = {
    "trips_prior": ("rate_code", "cbd_congestion_fee", *DELIVERY_COLUMNS),
    "trips_2024": ("cbd_congestion_fee", *DELIVERY_COLUMNS),
    "trips_2025": DELIVERY_COLUMNS,
    "trip_deliveries": (),
}
LEGACY_COLUMN_TYPES = {"passenger_count": pa.int64(), "payment_type": pa.int32()}
SPARK_TYPES = {pa.int64(): "bigint", TIMESTAMP_TYPE: "timestamp_ntz"}
SPARK_SCHEMA = ", ".join(
    f"{n} {SPARK_TYPES.get(dtype, dtype)}" for n, (dtype, _) in COLUMNS.items()
)
# Landing files spell these columns in mixed case.
RAW_COLUMN_NAMES = {
    name.lower(): name for name in ("VendorID", "PULocationID", "DOLocationID")
}

ZONES = [
    (1, "Manhattan", "Midtown", "Yellow Zone"),
    (2, "Manhattan", "Upper East Side", "Yellow Zone"),
    (3, "Queens", "Astoria", "Boro Zone"),
    (4, "Brooklyn", "Park Slope", "Boro Zone"),
    (5, "Manhattan", "Midtown", "Yellow Zone"),
    (6, "manhattan", "midtown", "Yellow Zone"),
    (7, "Manhattan ", 'Quay, "Old" 灯台', None),
    (8, None, "Open Water", None),
    (9, "N/A", None, "N/A"),
]


def file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def make_trip(
    pickup: str | datetime = "2024-12-10 08:30",
    minutes: float = 15,
    route=(1, 2),
    **overrides,
):
    """Build a default raw trip sourced from its pickup month's file, then apply column overrides."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        name: value
        for name, (_, value) in COLUMNS.items()
        if name not in DELIVERY_COLUMNS
    }
    return defaults | {
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
        "pulocationid": route[0],
        "dolocationid": route[1],
        "cbd_congestion_fee": 0.75 if start.year >= 2025 else None,
        "source_file": file_name(f"{start:%Y-%m}"),
        **overrides,
    }


POST_FEE_PICKUP = "2025-01-10 18:00"
# December: three valid trips and four invalid. January: two valid and one over the duration limit.
DECEMBER_TRIPS = [
    make_trip(**overrides)
    for overrides in (
        {},
        {"fare_amount": 25.0, "total_amount": 30.0},
        {"route": (3, 1)},
        {"fare_amount": 0.0},
        {"trip_distance": 150.0},
        {"passenger_count": 0},
        {"minutes": -5},
    )
]
JANUARY_TRIPS = [
    make_trip(POST_FEE_PICKUP, 10),
    make_trip(POST_FEE_PICKUP, 12, route=(99, 2)),
    make_trip(POST_FEE_PICKUP, 2000),
]


def make_trip_table(records: list[dict], name: str) -> pa.Table:
    """Convert records to an Arrow table with the schema of the named archive table."""
    types = {column: dtype for column, (dtype, _) in COLUMNS.items()}
    if name == "trips_prior":
        types |= LEGACY_COLUMN_TYPES
    schema = pa.schema(
        [
            field
            for field in types.items()
            if field[0] not in MISSING_COLUMNS_BY_TABLE[name]
        ]
    )
    return pa.Table.from_pylist(records, schema)


def make_zone_table() -> pa.Table:
    columns = ("locationid", "borough", "zone_name", "service_zone")
    return pa.Table.from_pylist(
        [dict(zip(columns, zone, strict=True)) for zone in ZONES]
    )


def csv_line(fields) -> str:
    return ",".join(
        '"' + str(f).replace('"', '""') + '"' if f is not None else "" for f in fields
    )


def make_zone_csv_lines() -> list[str]:
    return ["LocationID,Borough,Zone,service_zone", *map(csv_line, ZONES)]


def write_zone_csv(output_dir: Path) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / "taxi_zone_lookup.csv").write_text(
        "\n".join(make_zone_csv_lines()), encoding="utf-8"
    )


def write_monthly_file(
    output_dir: str | Path, month: str, records: list[dict], name: str | None = None
) -> Path:
    """Write a monthly Parquet file using that year's schema."""
    table_name = {"2023": "trips_prior", "2024": "trips_2024"}.get(
        month[:4], "trips_2025"
    )
    table = make_trip_table(records, table_name).drop_columns("source_file")
    path = Path(output_dir, name or file_name(month))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.rename_columns(RAW_COLUMN_NAMES), path)
    return path


def rewrite_with_nanoseconds(path: Path) -> None:
    """Rewrite a landing file with nanosecond timestamps, adding 999 ns to each."""
    table = pq.read_table(path)
    for index, field in enumerate(table.schema):
        if field.type == TIMESTAMP_TYPE:
            shifted = pc.add(
                table[index].cast(pa.timestamp("ns")), pa.scalar(999, pa.duration("ns"))
            )
            table = table.set_column(index, field.name, shifted)
    pq.write_table(table, path)


def write_archive(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write an archive with the given trip records; omitted trip tables are written empty."""
    for name in MISSING_COLUMNS_BY_TABLE:
        table = make_trip_table(tables.get(name, []), name)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    pq.write_table(make_zone_table(), output_dir / "zones.parquet")
    district_zones = {"locationid": [1, 5, 1, 400, None]}
    pq.write_table(pa.table(district_zones), output_dir / "district_zones.parquet")

    edge_case_lines = [
        "",
        "1,Queens,Midtown East,",
        "x,A,B,C",
        "10,A",
        "11,A,B,C,D",
        "99,N,\\,",
    ]
    lines = make_zone_csv_lines() + edge_case_lines
    numbered_lines = {"line_no": range(1, len(lines) + 1), "line_text": lines}
    pq.write_table(pa.table(numbered_lines), output_dir / "zone_lines.parquet")

    names = [
        *map(file_name, ("2024-09", "2024-12", "2025-01")),
        "yellow-tripdata_2025-02.parquet",
    ]
    listing = {"file_name": names, "landed_at": [datetime(2025, 4, 1)] * len(names)}
    pq.write_table(pa.table(listing), output_dir / "raw_files.parquet")
    return str(output_dir)


EDGE_CASE_VALUES = {
    "vendorid": [None],
    "tpep_pickup_datetime": [None],
    "tpep_dropoff_datetime": [None],
    "passenger_count": [None, 0, 6, 7],
    "trip_distance": [None, NAN, 0.0, 0.01, 99.99, 100.0],
    "store_and_fwd_flag": [None, "", " Y"],
    "pulocationid": [None, 99, -1],
    "dolocationid": [None, 99, 2**40],
    "payment_type": [None, 2],
    "fare_amount": [None, 0.0, -5.0, 150.0, 2e6],
    "tip_amount": [None, -1.0, 0.0],
    "total_amount": [None, 0.0, 1.005],
    "congestion_surcharge": [None, -0.0],
    "cbd_congestion_fee": [None, 0.0],
}
# (pickup, minutes) pairs around the fee start date, midnight, DST transitions and duration limits.
EDGE_CASE_TIMES = [
    ("2024-12-31 23:59:59.999999", 10),
    ("2025-01-01 00:00", 10),
    ("2025-01-05 23:50", 10),
    ("2025-01-06 00:00", 1440),
    ("2025-01-07 08:00:30", 1440.6),
    ("2025-01-08 08:00:59", 0.04),
    ("2025-01-08 08:00:01", 0.9),
    ("2025-03-09 02:30:10", 40),
    ("2024-11-03 01:45", 30),
    ("1969-12-31 23:58:59.5", 3),
    ("2033-08-19 10:00", 5),
]


def generate_random_trips(
    months: list[str], count: int, seed: int, damage: float = 0.02
) -> list[dict]:
    """Generate random trips over a small set of routes and days.

    Each column in ``EDGE_CASE_VALUES`` gets an edge-case value with probability ``damage``.
    """
    rng = random.Random(seed)

    def generate_trip() -> dict:
        month_start = datetime.fromisoformat(f"{rng.choice(months)}-01")
        day = month_start + timedelta(days=rng.choice([0, 1, 7, 20, 27]))
        start = day + timedelta(seconds=rng.randrange(86400))
        fare = rng.randrange(500, 4000, 25) / 100
        record = make_trip(
            start,
            rng.randrange(90, 9000) / 60,
            route=(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 9]), rng.randint(1, 9)),
            vendorid=rng.choice([1, 2]),
            trip_distance=rng.randrange(10, 900) / 100,
            fare_amount=fare,
            tip_amount=rng.choice([0.0, 2.0, 3.25]),
            total_amount=fare + 4.5,
        )
        return record | {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < damage
        }

    return [generate_trip() for _ in range(count)]


def write_edge_case_archive(output_dir: Path) -> str:
    """Write an archive with nulls, NaNs, boundary values and malformed file names.

    About a third of the rows are duplicates.
    """
    autumn_trips = generate_random_trips(["2024-10", "2024-11", "2024-12"], 400, seed=1)
    winter_trips = generate_random_trips(["2025-01", "2025-02", "2025-03"], 400, seed=2)
    reversals = [
        r | {"total_amount": -r["total_amount"]}
        for r in autumn_trips[:40]
        if r["total_amount"]
    ]
    duplicate_trip = make_trip("2025-02-02 09:00", vendorid=None)
    edge_case_trips = [
        *(
            make_trip(start, minutes, source_file=file_name("2025-01"))
            for start, minutes in EDGE_CASE_TIMES
        ),
        make_trip(
            POST_FEE_PICKUP,
            route=(3, 4),
            fare_amount=NAN,
            total_amount=NAN,
            tip_amount=NAN,
        ),
        make_trip(POST_FEE_PICKUP, route=(8, 8), tip_amount=None),
        make_trip(POST_FEE_PICKUP, source_file=file_name("2025-13")),
        make_trip(
            POST_FEE_PICKUP, source_file="yellow_tripdata_a b%41+{c}=[é].parquet"
        ),
        make_trip(POST_FEE_PICKUP, source_file=""),
        *[duplicate_trip] * 450,
        *[duplicate_trip | {"total_amount": -20.0}] * 3,
        *(
            record | {"source_file": file_name("2025-01"), "cbd_congestion_fee": None}
            for record in autumn_trips[:5]
        ),
    ]

    def make_delivery(records: list[dict], day: int, **overrides) -> list[dict]:
        return [
            r | {"delivered_at": datetime(2025, 3, day, 2, 30)} | overrides
            for r in records
        ]

    february_trips = [
        r for r in winter_trips if r["source_file"] == file_name("2025-02")
    ]
    april_trips = generate_random_trips(["2025-04"], 60, seed=4)
    deliveries = [
        *make_delivery(
            [*february_trips[10:], *[duplicate_trip] * 200, make_trip("2025-02-03")],
            9,
            correction_note="a\nb",
        ),
        *make_delivery(february_trips[:30], 2),
        *make_delivery(
            [*april_trips, make_trip("2024-10-02", source_file=file_name("2025-04"))], 3
        ),
        *make_delivery(april_trips[:9], 4, source_file=file_name("2025-04") + ".tmp"),
        *make_delivery(generate_random_trips(["2025-05"], 30, seed=5), 5),
        *make_delivery(generate_random_trips(["2025-05"], 30, seed=6, damage=0.3), 6),
        *make_delivery(
            [
                make_trip(
                    POST_FEE_PICKUP,
                    7,
                    source_file="yellow_tripdata_a b%41+{c}=[é].parquet",
                )
            ],
            7,
        ),
    ]
    prior_months = ["2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03"]
    tables = {
        "trips_prior": [
            *generate_random_trips(prior_months, 300, seed=3),
            make_trip("2024-10-02"),
        ],
        "trips_2024": [*autumn_trips, *reversals, *reversals[:5]],
        "trips_2025": [*winter_trips, *edge_case_trips],
        "trip_deliveries": deliveries,
    }
    return write_archive(output_dir, tables)
