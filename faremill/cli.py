"""Build, check, publish and study the cab trip lakehouse under a data root."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame

from faremill.operators import dashboard, deliveries, reports
from faremill.plans import (
    history,
    inventory,
    layers,
    refresh,
    studies,
    updates,
    verification,
)
from faremill.session import start_session
from faremill.settings import Settings
from faremill.sources import views
from faremill.sources.lakehouse import Lakehouse
from faremill.sources.raw import LandingFolder, TripArchive
from faremill.sources.scratch import materialize
from faremill.streaming import distinct, monitors
from faremill.streaming import layers as streamed

EXIT_FAILURE = 1
EXIT_MISSING_INPUT = 2

# Streaming job -> its function, and whether that needs the zone lookup.
STREAMS = {
    "bronze": (streamed.stream_bronze, False),
    "silver": (streamed.stream_silver, True),
    "gold": (streamed.stream_gold, True),
    "hourly-demand": (monitors.stream_hourly_demand, False),
    "quality": (monitors.stream_quality, True),
    "distinct": (distinct.stream_distinct, False),
}


@dataclass(frozen=True)
class Commands:
    """One method per command. A method that returns False makes the process fail."""

    lake: Lakehouse
    source: LandingFolder | TripArchive
    options: argparse.Namespace

    def refresh(self) -> bool:
        """Rebuild and check all layers, and stop at a failed blocking check."""
        result = refresh.refresh(self.lake, self.source, self.options.resume)
        self._show(result.steps(self.lake.spark))
        return self._deliver(result)

    def build(self) -> None:
        """Rebuild one layer from the one before it, without checks."""
        for table, rows in refresh.build_layer(
            self.lake, self.source, self.options.layer
        ).items():
            print(f"{table}: {rows} rows")

    def check(self) -> bool:
        """Run all ten checks on the stored layers."""
        metrics = refresh.check_all(self.lake, self.source).collect()
        return self._deliver(refresh.RefreshResult(metrics=metrics))

    def quarantine(self) -> None:
        """Store the Bronze rows that cleaning removes, with the rules they break."""
        print(
            f"quarantine: {layers.build_quarantine(self.lake, self.lake.bronze.read())} rows"
        )

    def export(self) -> None:
        """Publish each report as a single Parquet file."""
        print(*layers.export_gold(self.lake).values(), sep="\n")

    def dashboard(self) -> None:
        """Print the published reports and the headline comparison."""
        published = layers.read_published_reports(self.lake)
        self._show(dashboard.compare_eras(published[reports.IMPACT_REPORT]))
        for name, report in published.items():
            self._show(dashboard.format_for_display(name, report))

    def verify(self) -> bool:
        """Fail unless the raw files still give the stored row counts and published reports."""
        result = verification.verify(self.lake, self.source)
        self._show(result.differences)
        return result.ok

    def update(self) -> bool:
        """Merge late or re-issued files into layers built with --incremental, and check them."""
        settings = self.lake.settings
        zones = self.source.zones()
        inbox = LandingFolder(self.lake.spark, self.options.inbox, settings.file_prefix)
        delivered = inbox.deliveries()
        verdicts = materialize(
            deliveries.evaluate_quality_gate(delivered, zones, settings)
        )
        self._show(verdicts)
        accepted = deliveries.get_accepted_rows(delivered, verdicts)
        none_blocked = verdicts.filter("verdict = 'blocked'").isEmpty()
        if self.options.dry_run:
            self._show(
                deliveries.find_changed_records(self.lake.bronze.read(), accepted)
            )
            return none_blocked
        return (
            self._deliver(updates.run_gated_update(self.lake, accepted, zones))
            and none_blocked
        )

    def history(self) -> None:
        """Print the figures of all runs, newest first, each beside its previous value."""
        runs = history.with_previous_values(self.lake)
        self._show(runs.orderBy(runs.run_no.desc(), "step", "metric"))

    def stream(self) -> None:
        """Run a streaming job over the files that it has not yet seen, then stop."""
        job, needs_zones = STREAMS[self.options.job]
        lookups = [self.source.zones()] if needs_zones else []
        print(
            job(
                self.lake, self.source.stream(self.options.files_per_batch), *lookups
            ).path
        )

    def study(self) -> None:
        """Run a profile, audit or analysis on the stored layers."""
        self._answer(
            studies.STUDIES[self.options.name](studies.Inputs(self.lake, self.source))
        )

    def sql(self) -> None:
        """Run SQL over the stored tables, which are views under their own names."""
        query = self.options.query
        stored = self.lake.stored_tables()
        # Opening a table lists all its files, so those that the query cannot mean stay closed.
        mentioned = {
            name: table for name, table in stored.items() if name in query.lower()
        }
        self._answer(
            views.create_session_with_views(self.lake.spark, **mentioned).sql(query)
        )

    def status(self) -> None:
        """Print the size of each layer, and the folders that no table uses any more."""
        self._show(inventory.get_table_stats(self.lake))
        for table in self.lake.stored_tables().values():
            for folder in table.unused_folders():
                print(f"unused: {folder}")

    def _deliver(self, result: refresh.RefreshResult) -> bool:
        history.record_run(self.lake, result)
        self._show(history.build_run_metrics(self.lake.spark, result))
        return result.ok

    def _answer(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            self._show(result)

    def _show(self, result: DataFrame) -> None:
        result.show(self.options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The command line: a command, the data root, and any setting as an option."""
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("root", help="the data root: a path or URI")
    shared.add_argument(
        "--archive", help="read raw trips from this archive instead of ROOT/raw"
    )
    shared.add_argument(
        "--rows", type=int, default=60, help="how many rows of a result to print"
    )
    settings = shared.add_argument_group("settings")
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        default = setting.default
        if isinstance(default, bool):
            settings.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            settings.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )

    parser = argparse.ArgumentParser(prog="faremill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(method: Callable) -> argparse.ArgumentParser:
        name, text = method.__name__, method.__doc__
        command = commands.add_parser(
            name, help=text, description=text, parents=[shared]
        )
        command.set_defaults(run=method)
        return command

    add(Commands.refresh).add_argument(
        "--resume",
        action="store_true",
        help="keep the layers that a broken run completed",
    )
    add(Commands.build).add_argument("layer", choices=refresh.LAYERS)
    for plain in (
        Commands.check,
        Commands.quarantine,
        Commands.export,
        Commands.dashboard,
        Commands.verify,
        Commands.history,
        Commands.status,
    ):
        add(plain)
    update = add(Commands.update)
    update.add_argument("inbox", help="the folder with the delivered monthly files")
    update.add_argument(
        "--dry-run",
        action="store_true",
        help="only show the verdicts and what re-issues change",
    )
    stream = add(Commands.stream)
    study = add(Commands.study)
    sql = add(Commands.sql)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)
    study.add_argument("name", choices=studies.STUDIES)
    sql.add_argument("query")
    for answering in (study, sql):
        answering.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, 1 after a failed check or verification, or 2 without input."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faremill").setLevel(logging.INFO)

    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    lake = Lakehouse(start_session(), options.root, settings)
    source = (
        TripArchive(lake.spark, options.archive) if options.archive else lake.landing
    )
    try:
        outcome = options.run(Commands(lake, source, options))
    except FileNotFoundError as error:
        print(f"faremill: {error}", file=sys.stderr)
        return EXIT_MISSING_INPUT
    return EXIT_FAILURE if outcome is False else 0
