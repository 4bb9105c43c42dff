"""Shared fixtures for the Spark session, lakehouses and sample archives."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from faremill import Lakehouse, Settings
from faremill.operators import cleaning, joins
from faremill.session import SPARK_TUNING_CONF
from faremill.sources.raw import TripArchive
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone that observes DST. Results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_TUNING_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing to simulate large-scale query plans."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def sample_archive(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the archive {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_archive() -> str:
    return sample_archive("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return sample_archive("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return made_up.write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return made_up.write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def medium_silver(spark, medium_archive):
    archive = TripArchive(spark, medium_archive)
    return cleaning.silver_trips(archive.trips(), archive.zones())


@pytest.fixture(scope="session")
def awkward_silver(spark, awkward_archive):
    archive = TripArchive(spark, awkward_archive)
    return cleaning.silver_trips(archive.trips(), archive.zones())


@pytest.fixture(scope="session")
def zones(spark):
    return spark.createDataFrame(made_up.make_zone_table())


@pytest.fixture(scope="session")
def raw_of(spark):
    """Return a factory that builds a raw trips DataFrame from synthetic records."""

    def create_raw_df(records):
        table = made_up.make_trip_table(records, "trip_deliveries")
        df = spark.createDataFrame(table, made_up.SPARK_SCHEMA)
        unused_cols = [
            name
            for name in made_up.DELIVERY_COLUMNS
            if not any(name in r for r in records)
        ]
        return df.drop(*unused_cols).withColumnRenamed("source_file", "_source_file")

    return create_raw_df


@pytest.fixture(scope="session")
def silver_of(raw_of, zones):
    """Return a factory that builds a Silver trips DataFrame from synthetic records."""
    return lambda records: cleaning.silver_trips(raw_of(records), zones)


@pytest.fixture
def empty_lake(spark, tmp_path) -> Lakehouse:
    """Create a lakehouse whose landing directory contains only the zone lookup."""
    made_up.write_zone_csv(tmp_path / "raw")
    return Lakehouse(spark, str(tmp_path), Settings(max_removed_share=0.6))


@pytest.fixture
def lake(empty_lake) -> Lakehouse:
    """Create a lakehouse whose landing directory contains ten trips (five valid) in two files."""
    made_up.write_monthly_file(
        empty_lake.landing.path, "2024-12", made_up.DECEMBER_TRIPS
    )
    made_up.write_monthly_file(
        empty_lake.landing.path, "2025-01", made_up.JANUARY_TRIPS
    )
    return empty_lake
