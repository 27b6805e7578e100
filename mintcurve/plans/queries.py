"""Queries that compute the published relations from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mintcurve.functions.keys import KEY_DAY_COLUMNS
from mintcurve.plans.models import read_models


def stage_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sets with columns renamed and cast."""
    return read_models(spark, data_dir).stage_sets


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products with attributes pivoted to columns and sealed products flagged."""
    return read_models(spark, data_dir).stage_products


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw prices rounded to cents, with the printing's surrogate key."""
    return read_models(spark, data_dir).stage_prices


def card_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all priced printings, including sealed ones, with product, set and release date."""
    return read_models(spark, data_dir).card_printings


def price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogued printing and day, with days since release.

    Sealed products are included.
    """
    return read_models(spark, data_dir).by_printing().price_snapshots


def printing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension of single-card printings, with rarity tier and analysis eligibility."""
    return read_models(spark, data_dir).printing_dimension


def daily_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per single-card printing and day, flagged rather than filtered."""
    return read_models(spark, data_dir).daily_price_fact


def analysis_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible, released and priced fact rows used by metrics and analyses."""
    return read_models(spark, data_dir).analysis_rows.selectExpr(
        *KEY_DAY_COLUMNS,
        "market_price",
        "days_since_set_release",
        "is_set_cohort_eligible"
    )


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lags, moving averages, gap-aware percent changes and drawdown per price series."""
    return read_models(spark, data_dir).price_metrics
