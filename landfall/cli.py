"""The command line: ``python -m landfall --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from landfall.catalog import JOBS
from landfall.model.feed import VERSIONED_ARRIVALS, FULL_ARRIVALS
from landfall.model.lake import Lake
from landfall.model.star import Star
from landfall.model.tables import AIRPORT, DEMOGRAPHICS, TABLES
from landfall.plans import build, compaction, dashboard, deliveries, editions
from landfall.plans.backfill import Backfill
from landfall.reports.access import run_query
from landfall.session import create_session, local_settings
from landfall.settings import Settings
from landfall.sources.delimited import AIRPORT_FORMAT, CITY_FORMAT
from landfall.sources.extracts import land_extracts
from landfall.sources.readers import read_source
from landfall.sources.schemas import ARRIVALS_FEED, ARRIVALS_RAW
from landfall.storage.scratch import temporary_steps
from landfall.streaming import extracts, feed

Arguments = argparse.Namespace

STREAMS = {
    job.__name__: job
    for job in (
        extracts.load_arrivals,
        extracts.count_weekly_origins,
        feed.upsert_arrivals,
        feed.count_daily_ports,
        feed.monitor_feed,
        feed.match_departures,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or save it as Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:34}{_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    spark = create_session(local_settings(args.local) if args.local else None)
    with temporary_steps(spark):
        result = args.command(spark, args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(args.rows, truncate=False)


def _build(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Build the six checked tables from the inputs named in a settings file."""
    settings = Settings.from_file(args.settings)
    if args.mode == "light":
        check = build.run_light_build(spark, settings)
        return build.describe_light_build(build.get_light_lake(spark, settings), check)
    tables = [table for table in TABLES if not args.table or table.name in args.table]
    build.run_build(spark, settings, mode=args.mode, strict=args.strict, tables=tables)
    return None


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the listed jobs on a lake or a raw folder."""
    job = JOBS[args.job]
    return job(
        spark,
        args.data,
        **{name: _parse_job_argument(job, name, text) for name, text in args.set},
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ask a SQL question of the six tables, the labels, the ports and the cities."""
    return run_query(Star(spark, args.data), args.question, **dict(args.set))


def _land(spark: SparkSession, args: Arguments) -> None:
    """Add extract files of any supported format to the landing zone, as Parquet by month."""
    land_extracts(read_source(spark, ARRIVALS_RAW, args.files), args.landing, "append")


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landed extract files that the ledger lacks, in month order."""
    backfill = Backfill(Lake(spark, args.lake))
    backfill.run(args.landing, args.max_extracts)
    if args.publish:
        backfill.publish()
    return backfill.ledger()


def _append(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a delivery's unknown records to the arrivals table."""
    delivery = read_source(spark, ARRIVALS_FEED, args.feed)
    return deliveries.append_arrivals(Lake(spark, args.lake), delivery)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a delivery into the arrivals table."""
    deliveries.merge_arrivals(
        Lake(spark, args.lake), read_source(spark, ARRIVALS_FEED, args.feed)
    )


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring the counts per day and port up to date with a delivery."""
    lake = Lake(spark, args.lake)
    delivery = read_source(spark, ARRIVALS_FEED, args.feed)
    return dashboard.refresh_dashboard(
        dashboard.Dashboard(lake), lake.read(VERSIONED_ARRIVALS), delivery
    )


def _refresh_airports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the airport table with a new edition of its files."""
    lake = Lake(spark, args.lake)
    quarantine = lake.rejected_lines_folder(AIRPORT)
    return editions.refresh_airports(
        lake, AIRPORT_FORMAT.read_files(spark, args.files, quarantine)
    )


def _refresh_cities(spark: SparkSession, args: Arguments) -> None:
    """Replace the demographics of the states that a new edition of the city files covers."""
    lake = Lake(spark, args.lake)
    quarantine = lake.rejected_lines_folder(DEMOGRAPHICS)
    editions.refresh_states(lake, CITY_FORMAT.read_files(spark, args.files, quarantine))


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the small files of the arrivals table."""
    table = Lake(spark, args.lake).complete_table(FULL_ARRIVALS)
    return compaction.compact_table(table, args.rows_per_file)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take in the files that have landed since a stream last ran."""
    job = STREAMS[args.job]
    if "labels" in inspect.signature(job).parameters:
        return job(spark, args.landing, args.lake, Star(spark, args.lake).labels)
    return job(spark, args.landing, args.lake)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("landfall")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the jobs for `run`.").set_defaults(
        command=None
    )

    def add(command: Callable[..., Any], *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        options = commands.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        options.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        options.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        options.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
        return options

    setting = {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    options = add(_build, "settings")
    options.add_argument(
        "--mode", choices=[*get_args(build.Mode), "light"], default="create"
    )
    options.add_argument(
        "--strict", action="store_true", help="stop on a failed check or bad line"
    )
    names = [table.name for table in TABLES]
    options.add_argument(
        "--table", action="append", choices=names, help="build only this table"
    )
    options = add(_run, "data")
    options.add_argument("job", choices=JOBS, metavar="JOB")
    options.add_argument("--set", help="a parameter of the job", **setting)
    options = add(_sql, "data")
    options.add_argument("question")
    options.add_argument("--set", help="the value of a :name marker", **setting)
    add(_land, "files", "landing")
    options = add(_backfill, "landing", "lake")
    options.add_argument("--max-extracts", type=int, help="stop after this many")
    options.add_argument(
        "--publish", action="store_true", help="then update the arrivals table"
    )
    add(_append, "lake", "feed")
    add(_merge, "lake", "feed")
    add(_dashboard, "lake", "feed")
    add(_refresh_airports, "lake", "files")
    add(_refresh_cities, "lake", "files")
    options = add(_compact, "lake")
    options.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    add(_stream, "landing", "lake").add_argument("job", choices=STREAMS)
    return parser


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_job_argument(job: Callable[..., Any], name: str, text: str) -> Any:
    """A command-line value as the type that the job declares for it."""
    parameters = inspect.signature(job).parameters
    if name not in parameters:
        raise SystemExit(f"{job.__name__} takes {list(parameters)[2:]}, not {name!r}")
    annotation = parameters[name].annotation
    kind = next(iter(get_args(annotation)), annotation)
    readers = {
        date: date.fromisoformat,
        bool: lambda word: word.lower() in ("true", "yes", "1"),
    }
    return readers.get(kind, kind)(text)
