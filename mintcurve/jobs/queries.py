"""Dry runs that execute each batch job against a data directory and return its output.

The data directory is never modified. Each call writes to a new directory under
``spark.checkpoint.dir``, showing what a job would do without touching a real warehouse. Jobs that
publish relations use isolated schemas named ``run_<id>_<layer>``.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from mintcurve.functions.dates import timestamp_ntz_literal
from mintcurve.functions.keys import KEY_COLUMN, KEY_DAY_COLUMNS, pack_key, unpack_key
from mintcurve.jobs import build, loads
from mintcurve.jobs.warehouse import Warehouse
from mintcurve.operators.joins import join_days
from mintcurve.operators.layout import is_clustered
from mintcurve.plans.facts import CATALOG_COLUMNS
from mintcurve.plans.models import Models
from mintcurve.plans.relations import RELATIONS
from mintcurve.runtime import (
    checkpointed,
    run_concurrently,
    new_scratch_path,
    create_local_df,
)
from mintcurve.sources.feed import Feed
from mintcurve.sources.landing import FEED_PRICE_COLUMNS, Landing
from mintcurve.sources.storage import DatePartitionedTable
from mintcurve.sources.tables import read_tables


class DryRun:
    """Input tables from a data directory, with an empty landing zone and warehouse for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = new_scratch_path(spark, "dry-run")
        self.tables = read_tables(spark, data_dir)
        self.landing = Landing(spark, f"{self.folder}/landing", fallback=self.tables)
        self.warehouse = Warehouse(
            spark, f"{self.folder}/warehouse", f"run_{uuid.uuid4().hex}"
        )

    @property
    def feed(self) -> Feed:
        return Feed(self.tables["feed_documents"])

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog lookup, checkpointed once and reused across loads."""
        return checkpointed(Models(self.tables).catalog.select(*CATALOG_COLUMNS))

    def import_prices(self) -> None:
        """Seed the landing zone with the input prices."""
        prices = self.tables["card_prices"]
        self.landing.prices.replace(prices, is_clustered(prices, "price_date"))

    def import_fact(self, fact: DatePartitionedTable | None = None) -> None:
        """Seed a fact table with the input prices. Defaults to the warehouse's fact table."""
        fact = fact or self.warehouse.fact
        loads.load_fact(
            self.tables["card_prices"], self.catalog, fact, full_refresh=True
        )

    def replay_loads(self, load_times: Sequence[datetime]) -> DatePartitionedTable:
        """Replay incremental loads as of ``load_times``, plus one now; return the fact table."""
        fact = loads.fact_table(self.spark, f"{self.folder}/fact", "load_run int")
        prices = self.tables["card_prices"]
        snapshots = [
            prices.filter(F.col("landed_at") < timestamp_ntz_literal(time))
            for time in load_times
        ]
        for run_id, snapshot in enumerate([*snapshots, prices], start=1):
            loads.load_fact(snapshot, self.catalog, fact, run_id)
        return fact


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and validate all eight relations; return control totals for each."""
    run = DryRun(spark, data_dir)
    return build.build_warehouse(run.tables, run.warehouse).totals


def gated_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build gated on error-severity checks; return the result for each source and model."""
    run = DryRun(spark, data_dir)
    results = build.build_gated(run.tables, run.warehouse)
    return create_local_df(
        spark,
        [astuple(result) for result in results],
        "relation string, status string, row_count bigint, failed_checks bigint",
    )


def upsert_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price corrections and return the fact table with its ``origin`` audit column."""
    run = DryRun(spark, data_dir)
    fact = loads.fact_table(spark, f"{run.folder}/fact", "origin string")
    run.import_fact(fact)
    loads.apply_corrections(run.tables["price_corrections"], run.catalog, fact)
    return fact.read()
