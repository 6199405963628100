"""CLI with one subcommand per job. Dates are passed explicitly; no job reads the system clock."""

import argparse
import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pickmetrics import schemas
from pickmetrics.catalog import QUERIES
from pickmetrics.errors import PickMetricsError
from pickmetrics.functions.periods import report_day_for
from pickmetrics.plans import (
    archives,
    backfill,
    daily,
    ingest,
    late_days,
    multi_site,
    quarantine,
)
from pickmetrics.session import build_session
from pickmetrics.settings import Settings
from pickmetrics.sources import history_text, tables
from pickmetrics.sources.database import Database, fetch_articles, fetch_picks
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.reports import ReportArchive
from pickmetrics.sources.versioned import TableLayout, VersionedTable
from pickmetrics.streaming import containers, detail, history, sessions, throughput
from pickmetrics.streaming.feed import Feed, await_all

log = logging.getLogger("pickmetrics")


def _json_file(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_OPTIONS: dict[str, dict[str, Any]] = {
    "picks": {"help": "path of the raw picks, or their table if --database is given"},
    "articles": {
        "help": "path of the article master, or its table if --database is given"
    },
    "lookup": {"help": "path of the tour lookup"},
    "database": {
        "type": _json_file,
        "help": "JSON file with url and other fields of Database",
    },
    "settings": {"type": _json_file, "help": "JSON file with fields of Settings"},
    "history": {"help": "folder of the history store"},
    "reports": {"help": "folder of the exported reports"},
    "output": {"help": "folder to write to"},
    "rejects": {"help": "folder for the rows that are set aside"},
    "input": {"help": "path of the table to take in"},
    "lines": {"help": "path of the old semicolon-separated history files"},
    "header": {"help": "how the header lines of those files begin, such as 'von;bis;'"},
    "deliveries": {
        "nargs": "+",
        "help": "paths of the deliveries, each known by its last name",
    },
    "one-row-per-line": {
        "action": "store_true",
        "help": "no field of the picks' text files has a line break, so they can be read in parts",
    },
    "table": {
        "help": "folder of the history store or of a stream's alerts, sessions or counts"
    },
    "landing": {"help": "folder in which the stream's Parquet files land"},
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "interval": {
        "help": "time between batches, such as '1 minute'; else end when caught up"
    },
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "extended": {"action": "store_true", "help": "export the seven-table report"},
    "run-date": {"type": date.fromisoformat, "help": "the day on which the job runs"},
    "report-day": {
        "type": date.fromisoformat,
        "help": "a day to report instead of the usual one",
    },
    "first-day": {"type": date.fromisoformat, "help": "first report day"},
    "last-day": {"type": date.fromisoformat, "help": "last report day"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "booking time that the last run reached",
    },
    "now": {"type": datetime.fromisoformat, "help": "the source's present time"},
}


class Commands:
    """Subcommand handlers. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.settings = Settings(**(args.settings or {}))
        self.store = HistoryStore(spark, args.history)
        self.feed = Feed(args.landing, args.checkpoint, args.interval)

    def daily(self) -> None:
        """Update the history for one day and export that day's report."""
        day = self.args.report_day or report_day_for(self.args.run_date)
        outputs = self.store, self._archive()
        daily.publish_day(
            self._sources(day), day, *outputs, self.settings, self.args.extended
        )

    def backfill(self) -> None:
        """Recompute the history for a date range."""
        backfill.backfill_history(
            self._sources(), *self._days(), self.store, self.settings
        )

    def reissue_comparisons(self) -> None:
        """Export comparisons for a date range, using the recomputed prior days as baselines."""
        backfill.backfill_comparisons(
            self._sources(),
            *self._days(),
            self.store.read(),
            self._archive(),
            self.settings,
        )

    def export_reports(self) -> None:
        """Export a report for every day with picks, without modifying the history."""
        backfill.export_reports(
            self._sources(), self.store.read(), self._archive(), self.settings
        )

    def late_days(self) -> None:
        """Recompute the days that received picks since the last run."""
        time_bounds = self.args.now, self.args.since
        late_days.rerun_late_days(
            self._sources(), self.store, *time_bounds, self.settings
        )

    def all_sites(self) -> None:
        """Update the history and KPI tables for every site."""
        self.settings = replace(self.settings, all_sites=True)
        multi_site.run_all_sites(
            self._sources(), self.store, self.args.output, self.settings
        )

    def quarantine(self) -> None:
        """Write accepted and excluded picks to separate tables in a new directory."""
        picks_df = tables.read_picks(
            self.spark, self.args.picks, self.args.one_row_per_line
        )
        quarantine.quarantine_picks(picks_df, self.args.output, self.settings)

    def ingest(self) -> None:
        """Ingest text exports of picks into a date-partitioned table, once per delivery."""
        by_name = {
            posixpath.basename(path.rstrip("/")): path for path in self.args.deliveries
        }
        if len(by_name) < len(set(self.args.deliveries)):
            raise PickMetricsError("two deliveries have the same name")
        ingest.ingest_deliveries(
            self.spark, by_name, self.args.output, self.args.one_row_per_line
        )

    def migrate(self) -> None:
        """Migrate a saved history or history log, plus legacy text files, to the history store."""
        args = self.args
        saved_df = history_text.import_saved_history(
            self.spark, args.input, args.rejects
        )
        archives.migrate_history(
            saved_df, args.lines, self.store, args.rejects, args.header
        )

    def merge_updates(self) -> None:
        """Merge batches of hourly rows into the history store."""
        updates_df = tables.read_table(
            self.spark, self.args.input, schemas.HISTORY_UPDATES
        )
        self.store.merge_updates(updates_df)

    def rebuild(self) -> None:
        """Rebuild history from archived position sheets."""
        sheets_df = tables.read_untyped(self.spark, self.args.input)
        lookup_df = tables.read_lookup(self.spark, self.args.lookup)
        archives.rebuild_from_sheets(sheets_df, lookup_df, self.store, self.settings)

    def save_history(self) -> None:
        """Save a copy of the history as a .csv or .parquet directory."""
        history_text.save_history(self.store.read(), self.args.output)

    def superseded(self) -> None:
        """List directories a table no longer references, for cleanup by a retention policy."""
        table = VersionedTable(
            self.spark, self.args.table, TableLayout(schemas.build_schema())
        )
        for folder in table.superseded_folders():
            print(folder)

    def query(self) -> None:
        """Run a report, audit, analysis or model query, and save or preview the result."""
        result_df = QUERIES[self.args.name](self.spark, self.args.data)
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show()

    def stream_detail(self) -> None:
        """Incrementally update the detail table from a stream of picks."""
        dims = self._master_data()
        await_all(
            detail.start_detail_table(self.feed, *dims, self.args.output, self.settings)
        )

    def stream_history(self) -> None:
        """Incrementally update the history from a stream of picks."""
        dims = self._master_data()
        await_all(
            history.start_hourly_history(self.feed, *dims, self.store, self.settings)
        )

    def stream_updates(self) -> None:
        """Merge a stream of hourly rows into the history store."""
        await_all(history.start_history_upsert(self.feed, self.store))

    def stream_alerts(self) -> None:
        """Maintain a table of alerts for overfull containers."""
        articles_df = tables.read_articles(self.spark, self.args.articles)
        output = self.args.output
        await_all(
            containers.start_overfull_alerts(
                self.feed, articles_df, output, self.settings
            )
        )

    def stream_sessions(self) -> None:
        """Maintain a table of work sessions per pick list."""
        io_args = self.feed, self.args.output
        await_all(
            sessions.start_pick_list_sessions(
                self.spark, *io_args, settings=self.settings
            )
        )

    def stream_throughput(self) -> None:
        """Maintain sliding-window counts per area and quarantine late-arriving picks."""
        io_args = self.feed, self.args.output, self.args.rejects
        await_all(
            *throughput.start_area_throughput(
                self.spark, *io_args, settings=self.settings
            )
        )

    def _days(self) -> tuple[date | None, date | None]:
        return self.args.first_day, self.args.last_day

    def _archive(self) -> ReportArchive:
        return ReportArchive(self.spark, self.args.reports)

    def _master_data(self) -> tuple[DataFrame, DataFrame | None]:
        articles_df = tables.read_articles(self.spark, self.args.articles)
        return articles_df, tables.read_lookup(self.spark, self.args.lookup)

    def _sources(self, day: date | None = None) -> tables.Sources:
        args = self.args
        date_range = (day, day) if day else self._days()
        if args.database is None:
            file_args = args.picks, args.articles, args.lookup, args.one_row_per_line
            return tables.Sources.from_files(self.spark, *file_args).between(
                *date_range
            )
        database = Database(
            picks_table=args.picks, articles_table=args.articles, **args.database
        )
        return tables.Sources(
            fetch_picks(self.spark, database, *date_range, self.settings),
            fetch_articles(self.spark, database, self.settings),
            tables.read_lookup(self.spark, args.lookup),
        )


# Maps each subcommand to its (required, optional) options.
_USAGE: dict[Callable[[Commands], None], tuple[str, str]] = {
    Commands.daily: (
        "run-date picks articles history reports",
        "lookup database report-day extended",
    ),
    Commands.backfill: ("first-day last-day picks articles history", "lookup database"),
    Commands.reissue_comparisons: (
        "first-day last-day picks articles history reports",
        "database",
    ),
    Commands.export_reports: (
        "picks articles history reports",
        "lookup database first-day last-day",
    ),
    Commands.late_days: ("now picks articles history", "lookup database since"),
    Commands.all_sites: (
        "picks articles history output",
        "lookup database first-day last-day",
    ),
    Commands.quarantine: ("picks output", ""),
    Commands.ingest: ("deliveries output", "one-row-per-line"),
    Commands.migrate: ("history rejects", "input lines header"),
    Commands.merge_updates: ("input history", ""),
    Commands.rebuild: ("input history", "lookup"),
    Commands.save_history: ("history output", ""),
    Commands.superseded: ("table", ""),
    Commands.stream_detail: ("landing checkpoint articles output", "lookup interval"),
    Commands.stream_history: ("landing checkpoint articles history", "lookup interval"),
    Commands.stream_updates: ("landing checkpoint history", "interval"),
    Commands.stream_alerts: ("landing checkpoint articles output", "interval"),
    Commands.stream_sessions: ("landing checkpoint output", "interval"),
    Commands.stream_throughput: ("landing checkpoint output rejects", "interval"),
    Commands.query: ("name data", "output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Options that a subcommand does not define default to ``None``."""
    parser = argparse.ArgumentParser(
        prog="pickmetrics", description="Order-picking KPIs on Spark."
    )
    parser.set_defaults(**{option.replace("-", "_"): None for option in _OPTIONS})
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _USAGE.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        if "picks" in required:
            optional += " one-row-per-line"
        for option in optional.split() + (
            [] if handler is Commands.query else ["settings"]
        ):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand to completion and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(Commands(spark, args))
    except (PickMetricsError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
