"""Command-line interface for running jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from mintcurve.jobs import answers, build, ingest, runs, upkeep
from mintcurve.jobs.quarantine import Quarantine, screen_landing
from mintcurve.jobs.warehouse import Warehouse
from mintcurve.named import named_queries
from mintcurve.runtime import build_session
from mintcurve.sources.feed import CARD_CATEGORY, FeedTree
from mintcurve.sources.files import Location
from mintcurve.sources.landing import Landing
from mintcurve.sources.lookups import LOOKUP_KEYS, read_lookup_files
from mintcurve.sources.schemas import SCHEMAS
from mintcurve.streaming.batches import stream_table
from mintcurve.streaming.fact_refresh import FactRefresh

_OPTIONS = {
    "feed": dict(
        required=True, help="folder that holds the live/ and archive/ JSON trees"
    ),
    "category": dict(
        type=int, default=CARD_CATEGORY, help="the feed's category of products"
    ),
    "landing": dict(required=True, help="folder of the landed tables"),
    "warehouse": dict(required=True, help="folder of the stored relations"),
    "files": dict(
        required=True, help="folder with rarity_tiers.csv and release_overrides.csv"
    ),
    "corrections": dict(required=True, help="Parquet file or folder of re-sent prices"),
    "start": dict(
        required=True, type=date.fromisoformat, help="first day, as YYYY-MM-DD"
    ),
    "end": dict(type=date.fromisoformat, help="last day; by default the first"),
    "today": dict(
        type=date.fromisoformat, default=date.today(), help="the day of the live feed"
    ),
    "gated": dict(
        action="store_true", help="hold back what lies behind a failed error check"
    ),
    "kept": dict(
        required=True, help="new folder for the landing of the rows that pass"
    ),
    "quarantine": dict(required=True, help="folder for the rejected rows"),
    "output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
}


class _RunContext:
    """Spark session and parsed options, with factories for the feed, landing zone and warehouse."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def feed(self) -> FeedTree:
        return FeedTree(self.spark, self.options.feed, self.options.category)

    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)


def _lookups(run: _RunContext) -> None:
    """Load the two CSV lookup tables into the landing zone."""
    ingest.load_lookups(read_lookup_files(run.spark, run.options.files), run.landing())


def _catalog(run: _RunContext) -> None:
    """Overwrite the landed sets, products and attributes with today's snapshot."""
    ingest.ingest_catalog(run.feed(), run.landing())


def _prices(run: _RunContext) -> bool:
    """Ingest prices for a date or date range, skipping dates already ingested."""
    date_range = run.options.start, run.options.end
    outcomes = ingest.backfill_prices(
        run.feed(), run.landing(), *date_range, today=run.options.today
    )
    return any(outcome.problem for outcome in outcomes.values())


def _build(run: _RunContext) -> bool:
    """Rebuild the whole warehouse from the landing zone and run data quality checks."""
    tables = run.landing().tables()
    if run.options.gated:
        return bool(build.failed_relations(build.build_gated(tables, run.warehouse())))
    build.build_warehouse(tables, run.warehouse())
    return False


def _bootstrap(run: _RunContext) -> None:
    """Ingest the catalog, backfill prices from the start date, and build the warehouse."""
    date_range = run.options.start, run.options.today
    runs.bootstrap(run.feed(), run.landing(), run.warehouse(), *date_range)


def _daily(run: _RunContext) -> bool:
    """Ingest recent dates, append to the fact table, rebuild metrics, and report check results."""
    stores = run.feed(), run.landing(), run.warehouse()
    return runs.daily_refresh(
        *stores, run.options.today, gated=run.options.gated
    ).has_failed


def _screen(run: _RunContext) -> None:
    """Copy valid rows to a new landing zone and quarantine rows that fail the source checks."""
    if Location(run.spark, run.options.kept).children():
        raise FileExistsError(f"{run.options.kept} is not a new folder")
    tables = run.landing().tables()
    valid_landing = Landing(run.spark, run.options.kept)
    screen_landing(tables, valid_landing, Quarantine(run.spark, run.options.quarantine))
    for lookup in LOOKUP_KEYS:
        valid_landing.snapshot(lookup).replace(tables[lookup])


def _stream(run: _RunContext) -> None:
    """Stream all price files that have landed since the last run into the marts."""
    prices = stream_table(run.spark, run.options.landing, "card_prices")
    FactRefresh(run.landing().tables(), run.warehouse()).run(prices)


def _correct(run: _RunContext) -> None:
    """Upsert price corrections into the marts and persist them for future runs."""
    corrections = run.spark.read.schema(SCHEMAS["price_corrections"]).parquet(
        run.options.corrections
    )
    upkeep.merge_corrections(corrections, run.warehouse())


def _load(run: _RunContext) -> None:
    """Incrementally stage and load landed dates newer than those in the warehouse."""
    upkeep.load_new_days(run.landing().tables()["card_prices"], run.warehouse())


def _repair(run: _RunContext) -> None:
    """Restage and reload dates where the warehouse differs from the landing zone."""
    upkeep.take_in_late_rows(run.landing().tables()["card_prices"], run.warehouse())


def _restate(run: _RunContext) -> None:
    """Load updated lookup tables and rebuild all marts with them."""
    lookups = read_lookup_files(run.spark, run.options.files)
    runs.restate_history(lookups, run.landing(), run.warehouse())


def _query(run: _RunContext) -> None:
    """Run a named query against a data directory or a warehouse's stored marts."""
    name = run.options.name
    if run.options.warehouse:
        result = answers.answer(run.warehouse(), [name])[name]
    else:
        result = named_queries()[name](run.spark, run.options.data)
    if run.options.output:
        result.write.parquet(run.options.output)
    else:
        result.show(50, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mintcurve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[_RunContext], bool | None], *options: str
    ):
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    add_command("lookups", _lookups, "files", "landing")
    add_command("catalog", _catalog, "feed", "category", "landing")
    add_command(
        "prices", _prices, "feed", "category", "landing", "start", "end", "today"
    )
    add_command("build", _build, "landing", "warehouse", "gated")
    add_command(
        "bootstrap",
        _bootstrap,
        "feed",
        "category",
        "landing",
        "warehouse",
        "start",
        "today",
    )
    add_command(
        "daily", _daily, "feed", "category", "landing", "warehouse", "today", "gated"
    )
    add_command("screen", _screen, "landing", "kept", "quarantine")
    add_command("stream", _stream, "landing", "warehouse")
    add_command("correct", _correct, "corrections", "warehouse")
    add_command("load", _load, "landing", "warehouse")
    add_command("repair", _repair, "landing", "warehouse")
    add_command("restate", _restate, "files", "landing", "warehouse")
    query = add_command("query", _query, "output")
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="data folder, such as a landing")
    source.add_argument(
        "--warehouse", help="warehouse whose marts hold all that the query needs"
    )
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if any date failed to ingest or a gated run failed."""
    options = _parser().parse_args(argv)
    if options.job is None:
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mintcurve").setLevel(logging.INFO)
    has_failed = options.job(_RunContext(build_session(), options))
    return 1 if has_failed else 0
