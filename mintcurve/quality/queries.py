"""Checks and audits for the tables in a data directory. A check passes if it returns no rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from mintcurve.functions.keys import PRINTING_DAY_COLUMNS
from mintcurve.operators import assertions
from mintcurve.plans.catalog import map_tiers
from mintcurve.plans.models import Marts, open_marts, read_models
from mintcurve.plans.staging import stage_prices_in_cents, get_latest_corrections
from mintcurve.quality.report import build_quality_report, precompute_coverage_checks
from mintcurve.quality.rules import PRINTING_TYPES
from mintcurve.quality.suites import MODEL_CHECKS, SOURCE_CHECKS
from mintcurve.runtime import checkpointed, enable_shuffle_cleanup
from mintcurve.sources.feed import Feed
from mintcurve.sources.tables import LazyTables, read_table, read_tables


def check_null_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price rows that staging drops for a null product ID or printing type."""
    prices = read_table(spark, data_dir, "card_prices").select(
        "price_date", "group_id", "product_id", "sub_type_name", "market_price"
    )
    return assertions.check_not_null(prices, "product_id", "sub_type_name")


def check_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs in the raw catalog."""
    return assertions.check_unique(
        read_table(spark, data_dir, "card_products"), "product_id"
    )


def check_price_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (printing, date) keys in the staged prices."""
    prices = read_models(spark, data_dir).stage_prices
    return assertions.check_unique_combination(prices, PRINTING_DAY_COLUMNS)


def check_printing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown printing types with their printing counts."""
    printings = read_models(spark, data_dir).card_printings
    unknown_types = assertions.check_accepted_values(
        printings, "printing_type", PRINTING_TYPES
    )
    return unknown_types.withColumnRenamed("row_count", "printing_count")


def check_date_gaps(spark: SparkSession, source: str | Marts) -> DataFrame:
    """Return date ranges with no fact rows. Every series misses a daily change at each gap."""
    return assertions.check_date_gaps(open_marts(spark, source).observations)


def source_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all checks on the landing and staging layers."""
    return build_quality_report(read_models(spark, data_dir), SOURCE_CHECKS)


def model_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all checks on the intermediate and mart layers."""
    models = read_models(spark, data_dir)
    models = models.with_catalog(checkpointed(models.catalog))
    models.card_printings = checkpointed(models.card_printings)
    partitioned_models = models.by_printing()
    daily_relations = {
        name: partitioned_models[name]
        for name in ("price_snapshots", "daily_price_fact", "price_metrics")
    }
    with enable_shuffle_cleanup(spark):
        checks = precompute_coverage_checks(MODEL_CHECKS, daily_relations)
    return build_quality_report(
        LazyTables(models.__getitem__).replacing(**daily_relations), checks
    )
