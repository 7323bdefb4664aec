"""The command line. A command exits with 1 when the data needs someone's attention."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger import schemas
from airledger.errors import ConstraintError, DataError
from airledger.jobs.audit import REJECTED_FILES, REJECTED_RECORDS
from airledger.jobs.build import attach_models, build_models
from airledger.jobs.compaction import ROWS_PER_FILE, compact_periods
from airledger.jobs.database import DatabaseTable, export_rows
from airledger.jobs.flights import load_flight_year
from airledger.jobs.incremental import restate_and_refresh
from airledger.jobs.inserts import insert_extracts
from airledger.jobs.refresh import raw_freshness, refresh_warehouse
from airledger.jobs.reset import reset_warehouse, restore_snapshot
from airledger.jobs.validation import MONTHS, require_sources, source_coverage
from airledger.jobs.weather import merge_weather, reload_weather_year
from airledger.plans import panels
from airledger.quality import previews
from airledger.quality.freshness import require_fresh
from airledger.quality.model_checks import check_models, require_passing
from airledger.reports import REPORTS
from airledger.session import start_session
from airledger.sources.landing import Landing, watch_folder
from airledger.storage import checkpoint
from airledger.streaming import archives, episodes, latest_flights, marts, weather
from airledger.streaming.sinks import FoldedTable
from airledger.warehouse import RAW, RAW_TABLES, WEATHER_DAILY, Warehouse

log = logging.getLogger(__name__)

# Database credentials come from the environment, which keeps them out of the process list.
_CREDENTIALS = {"user": "AIRLEDGER_DB_USER", "password": "AIRLEDGER_DB_PASSWORD"}
_MAX_DISPLAY_ROWS = 50

# These exist only once some job has had something to put in them.
_OPTIONAL_TABLES = (
    REJECTED_FILES,
    REJECTED_RECORDS,
    archives.LIVE_FLIGHTS,
    archives.ARCHIVE_OUTCOMES,
    weather.UNREADABLE_FILES,
    marts.CARRIER_RELIABILITY,
    marts.AIRPORT_DAYS,
)
# These are merged when they are read, so a query finds them as views named after their readers.
_MERGE_ON_READ_TABLES = {
    weather.LIVE_WEATHER: weather.current_weather,
    latest_flights.LATEST_FLIGHTS: latest_flights.latest_flights,
    episodes.DELAY_EPISODES: episodes.delay_episodes,
}


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the raw tables, and a landing folder with the standard lookups, if they are absent."""
    _open(spark, args).raw_tables()
    _create_landing(spark, args).prepare()


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which months of a year have a usable archive."""
    coverage = source_coverage(
        _create_landing(spark, args), args.year, args.require_weather
    )
    _write_or_show(coverage)
    require_sources(coverage)


def preview_flights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what load-flights would make of each archive, and which headers it would use."""
    _show_tables(previews.preview_flight_load(_create_landing(spark, args), args.year))


def preview_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what load-weather would make of each file, and which days would change bucket."""
    _show_tables(
        previews.preview_weather_load(
            _open(spark, args), _create_landing(spark, args), args.year
        )
    )


def preview_restatement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which values restate would lose, and how many flights it would change."""
    warehouse = _open(spark, args)
    landing = _create_landing(spark, args)
    _show_tables(previews.of_restatement(warehouse, landing, args.year, args.month))


def load_flights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the delivered months of a year in the raw flights."""
    warehouse = _open(spark, args)
    landing = _create_landing(spark, args)
    commits = (
        [[month] for month in args.months] if args.month_by_month else [args.months]
    )
    load = load_flight_year(
        warehouse, landing, args.year, args.now, commits, args.resume
    )
    print(f"{load.total_rows} flights in months {list(load.loaded)}")
    if load.rejected:
        raise ConstraintError(
            f"months {load.rejected} were rejected; see raw.rejected_files"
        )


def load_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the hubs and reload a year of weather."""
    warehouse = _open(spark, args)
    landing = _create_landing(spark, args)
    delivery = reload_weather_year(warehouse, landing, args.year, args.now)
    if not delivery.is_accepted:
        raise DataError(f"the weather of {args.year} is {delivery.outcome}")


def revise_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge all landed weather files into the stored weather, deleting nothing."""
    files = _create_landing(spark, args).weather_files()
    _write_or_show(
        merge_weather(_open(spark, args), files, args.now).groupBy("action").count()
    )


def insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add each landed extract to the raw flights, whole or not at all."""
    records = _create_landing(spark, args).extracts()
    verdicts = insert_extracts(_open(spark, args), records, args.now)
    _write_or_show(verdicts.orderBy("accepted", "batch"))
    if refused := verdicts.filter("NOT accepted").count():
        raise ConstraintError(f"{refused} extracts were rejected")


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one month by the landed extracts, then update and test the models."""
    records = _create_landing(spark, args).extracts()
    result = restate_and_refresh(
        _open(spark, args), records, args.year, args.month, args.now
    )
    print("refreshed", *(f"{month:%Y-%m}" for month in result.months))
    result.build.require_sound()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the raw flights into few files in date order, changing no row."""
    _write_or_show(
        compact_periods(_open(spark, args), args.rows_per_file).orderBy("first_date")
    )


def freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show whether flights and weather were loaded recently enough."""
    ages = checkpoint(raw_freshness(_open(spark, args), args.now))
    _write_or_show(ages)
    require_fresh(ages)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all data tests on the models as they would be built, without building them."""
    outcomes = checkpoint(check_models(_open(spark, args).raw_tables()))
    _write_or_show(outcomes.orderBy("status", "model", "column_name"))
    require_passing(outcomes)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the carrier lookup, then build and test all models."""
    result = build_models(
        _open(spark, args), _create_landing(spark, args).carrier_names()
    )
    _write_or_show(result.summary(spark))
    result.require_sound()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do the whole batch run: validate, load, check freshness and build."""
    warehouse = _open(spark, args)
    landing = _create_landing(spark, args)
    result = refresh_warehouse(
        warehouse, landing, args.year, args.now, args.require_weather
    )
    _write_or_show(result.build.summary(spark))
    result.build.require_sound()


def reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Discard all flights, weather and audit rows, and reload from the landed extracts."""
    warehouse = _open(spark, args)
    landing = _create_landing(spark, args)
    days = spark.read.schema(schemas.WEATHER_DAILY).parquet(args.weather)
    _write_or_show(
        reset_warehouse(
            warehouse, landing.extracts(), days, landing.hub_list(), args.now
        )
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace all raw tables by those of a snapshot."""
    restore_snapshot(_open(spark, args), args.snapshot)


def follow_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load archives and weather files into the live tables as they land."""
    warehouse = _open(spark, args)
    landing = _create_landing(spark, args)
    stored_weather = warehouse.table(WEATHER_DAILY).read()
    _await_streams(
        archives.start_archive_ingest(warehouse, landing, args.every),
        weather.start_weather_upsert(warehouse, landing, stored_weather, args.every),
    )


def follow_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the live marts current from folders in which Parquet flights and weather arrive."""
    warehouse = _open(spark, args)
    flights = watch_folder(spark, args.flights, schemas.FLIGHTS)
    days = watch_folder(spark, args.weather, schemas.WEATHER_DAILY)
    _await_streams(
        marts.start_carrier_reliability(warehouse, flights, args.every),
        marts.start_weather_impact(warehouse, flights, days, args.every),
        latest_flights.start_latest_flights(warehouse, flights, args.every),
        episodes.start_delay_episodes(warehouse, flights, args.every),
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the four dashboard panels from the built models."""
    board = panels.build_dashboard(
        _attach_warehouse(spark, args), args.year, args.month
    )
    _show_tables(
        {title: panel.orderBy(panel.columns[0]) for title, panel in board.items()}
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on the warehouse's tables and views."""
    _attach_warehouse(spark, args)
    _write_or_show(spark.sql(args.query), args.output)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table or view into a relational database."""
    rows = spark.table(_attach_warehouse(spark, args).prefix + args.source)
    declared = {f"{RAW}.{spec.name}": spec.schema for spec in RAW_TABLES}
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIALS.items()
        if name in os.environ
    }
    target = DatabaseTable(args.url, args.table, login)
    count = export_rows(
        rows, declared.get(args.source, rows.schema), target, args.replace
    )
    print(f"{count} rows in {args.table}")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a snapshot, or on the raw folder of a warehouse."""
    run = REPORTS[args.name]
    accepted = inspect.signature(run).parameters.keys() & {
        "year",
        "month",
        "count",
        "now",
    }
    given = {
        name: getattr(args, name)
        for name in accepted
        if getattr(args, name) is not None
    }
    _write_or_show(run(spark, args.snapshot, **given), args.output)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or start_session(), args)
    except DataError as problem:
        log.error("%s", problem)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    options = {
        "name": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
        "query": {"help": "Spark SQL, such as 'SELECT * FROM analytics.dim_carrier'"},
        "--warehouse": {"required": True, "help": "the warehouse's root folder"},
        "--prefix": {"default": "", "help": "goes before the names of the namespaces"},
        "--landing": {"required": True, "help": "the landing folder"},
        "--through-spark": {
            "action": "store_true",
            "help": "let Spark fetch archives, whole",
        },
        "--snapshot": {"required": True, "help": "a folder of <table>.parquet"},
        "--flights": {"required": True, "help": "a folder of Parquet flight rows"},
        "--weather": {"required": True, "help": "a folder of Parquet weather rows"},
        "--output": {
            "help": "a new folder for all rows as Parquet; by default some are shown"
        },
        "--year": {"required": True, "type": int},
        "--month": {"required": True, "type": int, "choices": MONTHS},
        "--months": {"type": int, "choices": MONTHS, "nargs": "+", "default": MONTHS},
        "--count": {"type": int, "help": "the length of a top list"},
        "--rows-per-file": {
            "type": int,
            "default": ROWS_PER_FILE,
            "help": "at most %(default)s",
        },
        "--now": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "the run's clock",
        },
        "--month-by-month": {
            "action": "store_true",
            "help": "finish each month before the next",
        },
        "--resume": {
            "action": "store_true",
            "help": "skip months finished under the same --now",
        },
        "--require-weather": {
            "action": "store_true",
            "help": "fail without a weather file",
        },
        "--source": {
            "default": "raw.flights",
            "help": "the table or view, by default %(default)s",
        },
        "--url": {"required": True, "help": "the JDBC address of the database"},
        "--table": {"required": True, "help": "the table in the database"},
        "--replace": {
            "action": "store_true",
            "help": "discard the rows that the table holds",
        },
        "--every": {
            "help": "keep running at an interval like '1 minute', not just to catch up"
        },
    }
    parser = argparse.ArgumentParser(prog="airledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *names: str, optional: Sequence[str] = ()) -> None:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        arguments = commands.add_parser(name, help=summary, description=summary)
        arguments.set_defaults(command=command)
        for option in names:
            arguments.add_argument(option, **options[option])
        for option in optional:
            arguments.add_argument(option, **options[option] | {"required": False})

    stored = ("--warehouse", "--prefix")
    landed = ("--landing", "--through-spark")
    load = (*stored, *landed, "--now")
    add(init, *stored, *landed)
    add(refresh, *load, "--year", "--require-weather")
    add(validate, *landed, "--year", "--require-weather")
    add(preview_flights, *landed, "--year")
    add(preview_weather, *stored, *landed, "--year")
    add(preview_restatement, *stored, *landed, "--year", "--month")
    add(load_flights, *load, "--year", "--months", "--month-by-month", "--resume")
    add(load_weather, *load, "--year")
    add(revise_weather, *load)
    add(insert, *load)
    add(restate, *load, "--year", "--month")
    add(compact, *stored, "--rows-per-file")
    add(freshness, *stored, "--now")
    add(check, *stored)
    add(build, *stored, *landed)
    add(reset, *load, "--weather")
    add(restore, *stored, "--snapshot")
    add(follow_landing, *stored, *landed, "--every")
    add(follow_feeds, *stored, "--flights", "--weather", "--every")
    add(dashboard, *stored, "--year", "--month")
    add(sql, "query", *stored, "--output")
    add(export, *stored, "--source", "--url", "--table", "--replace")
    overrides = ("--now", "--year", "--month", "--count")
    add(report, "name", "--snapshot", "--output", optional=overrides)
    return parser


def _instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names a zone."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _open(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _create_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return Landing(spark, args.landing, args.through_spark)


def _attach_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = _open(spark, args)
    attach_models(warehouse)
    for spec in _OPTIONAL_TABLES:
        if warehouse.holds(spec.layer, spec.name):
            warehouse.table(spec)
    for spec, read in _MERGE_ON_READ_TABLES.items():
        if FoldedTable.exists(warehouse, spec):
            read(warehouse).createOrReplaceTempView(warehouse.prefix + read.__name__)
    return warehouse


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for title, rows in tables.items():
        print(title)
        _write_or_show(rows)


def _await_streams(*streams: StreamingQuery) -> None:
    """Wait until every stream has ended. If one fails, stop the others and raise."""
    try:
        while not all([stream.awaitTermination(5) for stream in streams]):
            continue
    finally:
        for stream in streams:
            stream.stop()
