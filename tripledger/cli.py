"""Run the trip jobs on your own tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.times import PERIODS
from tripledger.jobs import JOBS
from tripledger.operators.lineage import checkpoint
from tripledger.plans.edits import merge_edits, initialize_current_trips
from tripledger.plans.export import export_by_month, build_manifest
from tripledger.plans.incremental import backfill, backfill_days, merge_loads
from tripledger.plans.ingest import load_files, load_lines
from tripledger.plans.payouts import close_months
from tripledger.plans.refresh import refresh, refresh_valid_uploads
from tripledger.plans.silver import Silver
from tripledger.quality.drift import detect_drift
from tripledger.quality.quarantine import quarantine_invalid_rows
from tripledger.schema import WIDE_SILVER_SCHEMA, Labels
from tripledger.session import open_session
from tripledger.sources import files
from tripledger.sources.catalog import Table
from tripledger.sources.editions import Edition
from tripledger.sources.scratch import tidy_up
from tripledger.sources.text_files import TextLayout
from tripledger.sources.workspace import Workspace
from tripledger.streaming.corrections import seed_trips, start_corrections
from tripledger.streaming.departures import start_departures
from tripledger.streaming.feeds import read_parquet_stream
from tripledger.streaming.intake import start_cleaning, start_deduplication
from tripledger.streaming.runner import Runner
from tripledger.streaming.sessions import start_sessions
from tripledger.streaming.summary import start_summary

_TRIP_STREAMS = {"clean": start_cleaning, "records": start_deduplication}
_STREAMS_BY_PERIOD = {"departures": start_departures, "sessions": start_sessions}


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one per public method. Method docstrings are used as help text."""

    spark: SparkSession
    options: argparse.Namespace

    def load_files(self) -> None:
        """Overwrite the bronze table with rows from semicolon-delimited text files."""
        line_separator = "\r\n" if self.options.crlf else "\n"
        layout = TextLayout(self.options.schema, line_separator, not self.options.split)
        load_files(self.options.path, self._target(), layout)

    def load_lines(self) -> None:
        """Append manual uploads line by line; malformed lines go to TARGET_quarantine."""
        target = self._target()
        load_lines(
            self.spark.read.parquet(self.options.path),
            target,
            target.sibling("quarantine"),
        )

    def refresh(self) -> None:
        """Rebuild the daily summary from the full bronze table."""
        bronze = self._source()
        silver = self._silver()
        labels = self._labels()
        if self.options.refuse_uploads:
            refresh_valid_uploads(
                bronze, silver, silver.sibling("refused_uploads"), labels
            )
        else:
            refresh(bronze, silver, self.options.strict, labels)

    def merge(self) -> None:
        """Idempotently merge a batch of newly loaded trips into the daily summary."""
        options = self.options
        bronze_df = self._source().read()
        start = options.loaded_from
        end = options.loaded_before
        merge_loads(
            bronze_df, start, end, options.batch_id, self._silver(), self._labels()
        )

    def backfill(self) -> None:
        """Rebuild the daily summary for a date range."""
        raw_df = self._source().read()
        backfill(
            raw_df,
            self._silver(),
            self.options.first_day,
            self.options.last_day,
            self._labels(),
        )

    def verify(self) -> int:
        """Show published metrics that differ from bronze; exit with 1 if any remain unrepaired."""
        raw_df = self._source().read()
        silver = self._existing(self.options.target)
        drift_df = checkpoint(
            detect_drift(raw_df, silver.read(), Silver(silver).labels)
        )
        self._show(drift_df.orderBy("dt_refe", "metric"))
        if drift_df.isEmpty():
            return 0
        if self.options.repair:
            backfill_days(raw_df, silver, drift_df)
        return 0 if self.options.repair else 1

    def describe(self) -> None:
        """Show a table's catalog metadata and its first rows."""
        table = self._existing(self.options.target)
        for name, value, comment in table.description():
            print(f"{name:<30}{value:<16}{comment or ''}".rstrip())
        self._show(table.read())

    def quarantine(self) -> None:
        """Write cleaned valid trips to TARGET and raw invalid trips to TARGET_quarantine."""
        target = self._target()
        quarantine_invalid_rows(
            self._source().read(), target, target.sibling("quarantine")
        )

    def export(self) -> None:
        """Export cleaned trips partitioned by month and show the manifest."""
        target = self._target()
        export_by_month(self._source().read(), target)
        self._show(build_manifest(target.read()).orderBy("trip_month"))

    def current_trips(self) -> None:
        """Reinitialize the current trips table with the most recently loaded record per trip."""
        initialize_current_trips(self._source().read(), self._target())

    def apply_edits(self) -> None:
        """Merge a change feed of inserts, updates and deletes into the current trips table."""
        merge_edits(self.spark.read.parquet(self.options.path), self._target())

    def settle(self) -> None:
        """Close open months through the given month and add their mileage payouts to the ledger."""
        edits_df, rates_df = map(
            self.spark.read.parquet, (self.options.edits, self.options.rates)
        )
        close_months(
            self._source().read(),
            edits_df,
            rates_df,
            self._target(),
            self.options.through,
        )

    def stream(self) -> None:
        """Incrementally update a table from a stream of Parquet files of trips or edits."""
        options = self.options
        target = (
            self._silver()
            if options.kind in ("summary", "corrections")
            else self._target()
        )
        if options.kind == "corrections":
            seed_trips(self._source().read(), target, self._labels())
            start_query = start_corrections
        elif options.kind == "summary":
            start_query = partial(start_summary, labels=self._labels())
        elif options.kind in _STREAMS_BY_PERIOD:
            start_query = partial(
                _STREAMS_BY_PERIOD[options.kind], period=options.period
            )
        else:
            start_query = _TRIP_STREAMS[options.kind]
        dataset = "trip_edits" if options.kind == "corrections" else "trips_raw"
        stream_df = read_parquet_stream(
            self.spark, options.landing, dataset, options.files_per_batch
        )
        runner = Runner(options.progress, options.every, options.compact_every)
        start_query(stream_df, target, runner).awaitTermination()

    def run(self) -> None:
        """Run a job on a directory of Parquet tables, and show its result or write it to TARGET."""
        result_df = JOBS[self.options.job](self.spark, self.options.data_dir)
        if self.options.target:
            self._target().overwrite(result_df)
        else:
            self._show(result_df)

    def _table(self, name: str) -> Table:
        root = self.options.root
        if root is None and name.count(".") == 1 and self._catalog_forgets():
            root = self.spark.conf.get("spark.sql.warehouse.dir")
        return Table(self.spark, name, self.options.format, root)

    def _catalog_forgets(self) -> bool:
        is_session_catalog = self.spark.catalog.currentCatalog() == "spark_catalog"
        return (
            is_session_catalog
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )

    def _existing(self, name: str) -> Table:
        table = self._table(name)
        if table.exists() or not table.folder:
            return table
        if edition := Edition.current(table):
            edition.show()
        elif files.exists(self.spark, table.folder):
            table.attach(table.folder)
        return table

    def _source(self) -> Table:
        if self.options.source_path is None:
            return self._existing(self.options.source)
        table = Workspace(self.spark, "source").table("trips", layer="bronze")
        table.attach(self.options.source_path)
        return table

    def _target(self) -> Table:
        return self._table(self.options.target)

    def _silver(self) -> Table:
        silver = self._target()
        if self.options.wide_counts and not Edition.current(silver):
            silver.create(WIDE_SILVER_SCHEMA)
        return silver

    def _labels(self) -> Labels | None:
        return self.options.labels and Labels(*self.options.labels)

    def _show(self, df: DataFrame) -> None:
        df.show(self.options.rows, truncate=80)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)
    with tidy_up():
        return options.method(Commands(open_session(options.app_name), options)) or 0


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        method: Callable, default_target: str | None, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"),
            help=_get_docstring_summary(method),
            description=_get_docstring_summary(method),
            parents=[_build_common_options(), *parents],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(method=method)
        if default_target:
            subparser.add_argument(
                "--target", default=default_target, help="table (default: %(default)s)"
            )
        return subparser

    source_options = _build_source_options()
    count_options = _build_count_options()
    silver_table = "silver.daily_trips"
    date_kwargs = {"type": date.fromisoformat, "help": "yyyy-MM-dd"}

    command = add_command(Commands.load_files, "bronze.trips")
    command.add_argument(
        "path", help="file or folder of files, each with a header line"
    )
    command.add_argument(
        "--schema", default=TextLayout.schema, help="their columns, as DDL"
    )
    command.add_argument("--crlf", action="store_true", help="lines end in CR LF")
    command.add_argument(
        "--split", action="store_true", help="split files; no value spans lines"
    )

    command = add_command(Commands.load_lines, "bronze.uploaded_trips")
    command.add_argument("path", help="Parquet rows of file_id, line_no and line_text")

    command = add_command(
        Commands.refresh, silver_table, source_options, count_options
    ).add_mutually_exclusive_group()
    command.add_argument(
        "--strict", action="store_true", help="stop at an unreadable value"
    )
    command.add_argument(
        "--refuse-uploads", action="store_true", help="skip uploads that hold one"
    )

    command = add_command(Commands.merge, silver_table, source_options, count_options)
    command.add_argument("batch_id", type=int, help="a number that only this batch has")
    command.add_argument("--loaded-from", **date_kwargs)
    command.add_argument("--loaded-before", **date_kwargs)

    command = add_command(
        Commands.backfill, silver_table, source_options, count_options
    )
    command.add_argument("first_day", **date_kwargs)
    command.add_argument("last_day", **date_kwargs)

    command = add_command(Commands.verify, silver_table, source_options)
    command.add_argument(
        "--repair", action="store_true", help="rebuild the days that differ"
    )

    add_command(Commands.describe, silver_table)
    add_command(Commands.quarantine, "silver.sound_trips", source_options)
    add_command(Commands.export, "silver.trips_by_month", source_options)
    add_command(Commands.current_trips, "silver.current_trips", source_options)

    command = add_command(Commands.apply_edits, "silver.current_trips")
    command.add_argument("path", help="Parquet rows of edits")

    command = add_command(Commands.settle, "silver.payouts", source_options)
    command.add_argument(
        "through", type=date.fromisoformat, help="any day of the last month"
    )
    command.add_argument("edits", help="Parquet rows of all edits")
    command.add_argument("rates", help="Parquet rows of mileage rates")

    command = add_command(Commands.stream, None, source_options, count_options)
    stream_kinds = ["summary", "corrections", *_TRIP_STREAMS, *_STREAMS_BY_PERIOD]
    command.add_argument("kind", choices=stream_kinds)
    command.add_argument("landing", help="folder in which the files land")
    command.add_argument(
        "progress", help="folder in which this stream keeps its progress"
    )
    command.add_argument("--target", required=True, help="table that the stream keeps")
    command.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    command.add_argument(
        "--files-per-batch", type=int, default=1000, help="(default: %(default)s)"
    )
    command.add_argument(
        "--compact-every", type=int, default=Runner.compact_every, help="batches"
    )
    command.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="partitions of departures and sessions",
    )

    command = add_command(Commands.run, None)
    command.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    command.add_argument(
        "data_dir", help="folder that holds trips_raw.parquet and other inputs"
    )
    command.add_argument("--target", help="table to replace by the result")
    command.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(job)}" for name, job in JOBS.items()
    )
    return parser


def _build_common_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--format", default="parquet", help="of new tables (default: %(default)s)"
    )
    parser.add_argument("--root", help="keep tables under ROOT/database/table")
    parser.add_argument(
        "--app-name", default="tripledger", help="name of the Spark session"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="rows to show (default: %(default)s)"
    )
    return parser


def _build_source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--source", default="bronze.trips", help="raw trips (default: %(default)s)"
    )
    group.add_argument(
        "--source-path", help="Parquet files of raw trips, instead of a table"
    )
    return parser


def _build_count_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--wide-counts", action="store_true", help="create silver with 64-bit counts"
    )
    parser.add_argument(
        "--labels",
        nargs=3,
        metavar=("BUSINESS", "PERSONAL", "MEETING"),
        help="the counted labels; silver keeps them until a refresh is given others",
    )
    return parser
