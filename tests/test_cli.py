"""End-to-end CLI tests, from raw files to query results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from faremill import Lakehouse
from faremill.cli import EXIT_FAILURE, EXIT_MISSING_INPUT, main
from faremill.plans.refresh import build_layer
from faremill.plans.studies import STUDIES, Inputs
from tests.made_up import (
    POST_FEE_PICKUP,
    write_monthly_file,
    generate_random_trips,
    make_trip,
    write_zone_csv,
)

LENIENT_ARGS = ("--max-removed-share", "0.6")


def test_refresh_signals_a_blocking_failure_and_stores_its_report(lake, capsys):
    assert main(["refresh", lake.root]) == EXIT_FAILURE
    assert "skipped" in capsys.readouterr().out
    assert main(["refresh", lake.root, "--resume", *LENIENT_ARGS]) == 0
    checks = lake.run_history.read().filter("status != 'built'")
    steps_by_run = checks.select("run_no", "step").distinct().groupBy("run_no")
    assert dict(steps_by_run.count().collect()) == {1: 8, 2: 10}
    assert (
        main(["sql", lake.root, "SELECT * FROM run_history WHERE status = 'failed'"])
        == 0
    )
    assert main(["history", lake.root]) == 0
    assert [main(["check", lake.root, *args]) for args in ((), LENIENT_ARGS)] == [
        EXIT_FAILURE,
        0,
    ]


def test_layer_by_layer_build_and_reporting_commands(lake, capsys, tmp_path):
    assert main(["dashboard", lake.root]) == EXIT_MISSING_INPUT
    assert main(["build", lake.root, "silver"]) == EXIT_MISSING_INPUT
    for layer in ("bronze", "bronze", "silver", "gold"):
        assert main(["build", lake.root, layer]) == 0
    for command in ("quarantine", "export", "dashboard", "verify", "status"):
        assert main([command, lake.root]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("silver: 5 rows", "-33.3%", "Avg fare ($)", "unused: ")
    )
    assert "gold_congestion_impact: 2 rows" in stdout

    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "sql",
                lake.root,
                "SELECT count(*) AS n FROM silver",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert pq.read_table(output_path).to_pydict() == {"n": [5]}
    assert main(["study", lake.root, "top-boroughs"]) == 0
    assert "Queens" in capsys.readouterr().out


def test_update_loads_valid_files_and_reports_blocked_files(lake, tmp_path, capsys):
    assert main(["refresh", lake.root, "--incremental", *LENIENT_ARGS]) == 0
    write_monthly_file(tmp_path / "inbox", "2025-01", [make_trip(POST_FEE_PICKUP)] * 4)
    write_monthly_file(
        tmp_path / "inbox",
        "2025-02",
        [make_trip(POST_FEE_PICKUP), make_trip(POST_FEE_PICKUP, fare_amount=0.0)],
    )
    assert (
        main(["update", lake.root, str(tmp_path / "inbox"), "--dry-run"])
        == EXIT_FAILURE
    )
    assert "2025-01-10 18:15:00" in capsys.readouterr().out
    assert lake.silver.read().count() == 5
    threshold_args = ("--max-removed-share", "0.4")
    assert (
        main(["update", lake.root, str(tmp_path / "inbox"), *threshold_args])
        == EXIT_FAILURE
    )
    assert lake.silver.read().count() == 3 + 4
    assert main(["update", lake.root, str(tmp_path / "inbox"), *LENIENT_ARGS]) == 0


def test_update_fails_after_blocked_refresh(lake, tmp_path):
    assert main(["refresh", lake.root, "--incremental"]) == EXIT_FAILURE
    write_monthly_file(tmp_path / "inbox", "2025-02", [make_trip(POST_FEE_PICKUP)])
    assert main(["update", lake.root, str(tmp_path / "inbox")]) == EXIT_FAILURE
    assert not lake.totals.exists()


def test_stream_from_an_archive(empty_lake, small_archive):
    assert main(["stream", empty_lake.root, "quality", "--archive", small_archive]) == 0
    assert not empty_lake.table("quality_status").read().isEmpty()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Inputs:
    root = tmp_path_factory.mktemp("studied")
    write_zone_csv(root / "raw")
    for seed, month in enumerate(("2023-12", "2024-12", "2025-01")):
        records = generate_random_trips([month], 200, seed)
        write_monthly_file(root / "raw", month, records + records[:2])
    lake = Lakehouse(spark, str(root))
    for layer in ("bronze", "silver"):
        build_layer(lake, lake.landing, layer)
    return Inputs(lake, lake.landing)


@pytest.mark.parametrize("name", STUDIES)
def test_every_study_runs_on_layers_built_from_landing_files(stored, name):
    assert STUDIES[name](stored).collect()
