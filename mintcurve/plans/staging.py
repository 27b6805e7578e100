"""Rename and cast landing table columns. Duplicates are kept so that checks can detect them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.functions.keys import KEY_COLUMN, surrogate_key
from mintcurve.functions.money import to_cents, to_money
from mintcurve.functions.text import parse_iso_timestamp, parse_integer
from mintcurve.operators.incremental import get_latest_versions
from mintcurve.operators.joins import join_lookup
from mintcurve.operators.reshape import pivot_attributes
from mintcurve.sources.schemas import PRICE_COLUMNS

# Maps each modelled product feed attribute to its output column.
ATTRIBUTE_COLUMNS = {
    "Number": "card_number",
    "Rarity": "rarity",
    "CardType": "card_type",
    "Stage": "evolution_stage",
    "HP": "hp",
    "Card Text": "card_text",
}

# Version ordering for corrections to the same price; the highest version takes precedence.
CORRECTION_VERSION = ("landed_at", "correction_id")

# Natural key of a raw price row.
LANDED_GRAIN = ("product_id", "sub_type_name", "price_date")

HAS_PRINTING_KEYS = "product_id IS NOT NULL AND sub_type_name IS NOT NULL"


def stage_sets(sets: DataFrame) -> DataFrame:
    """Rename and cast the raw set columns. Unparseable dates, such as ``TBA``, become null."""
    return sets.select(
        F.col("group_id").alias("set_id"),
        F.col("group_name").alias("set_name"),
        F.col("abbreviation").alias("set_abbreviation"),
        "is_supplemental",
        parse_iso_timestamp("published_on").cast("date").alias("set_published_date"),
        parse_iso_timestamp("modified_on").alias("source_modified_at"),
    )


def stage_products(products: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return one row per raw product, with attributes pivoted and sealed products flagged."""
    return attach_attributes(products, attributes).select(
        "product_id",
        "group_id",
        "product_name",
        F.col("clean_name").alias("product_name_clean"),
        "product_url",
        "image_url",
        parse_iso_timestamp("modified_on").alias("source_modified_at"),
        "card_number",
        "rarity",
        "card_type",
        "evolution_stage",
        parse_integer("hp").alias("hp"),
        "card_text",
        is_sealed("card_number", "rarity").alias("is_sealed_product"),
    )


def attach_attributes(products: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join the modelled attributes as string columns. Missing attributes are null."""
    pivoted_attributes = pivot_attributes(
        attributes, "product_id", "attribute_name", "attribute_value", ATTRIBUTE_COLUMNS
    )
    return join_lookup(products, pivoted_attributes, ["product_id"], "left")


def is_sealed(*card_columns: str) -> Column:
    """Flag a product as sealed (a box, pack or tin) when all ``card_columns`` are null."""
    return F.expr(" AND ".join(f"{column} IS NULL" for column in card_columns))


def stage_prices(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop rows with null printing keys, add the surrogate key and round prices to cents.

    Null prices are not imputed. The market price comes from sales and the others from open
    listings, so they are not interchangeable. ``extra_columns`` are passed through unchanged.
    """
    return prices.filter(HAS_PRINTING_KEYS).select(
        surrogate_key("product_id", "sub_type_name").alias(KEY_COLUMN),
        "price_date",
        "product_id",
        "group_id",
        F.col("sub_type_name").alias("printing_type"),
        *[to_money(column).alias(column) for column in PRICE_COLUMNS],
        *extra_columns,
    )


def stage_prices_in_cents(prices: DataFrame) -> DataFrame:
    """Return the :func:`stage_prices` rows for analysis, in cents and without the surrogate key."""
    return (
        prices.filter(HAS_PRINTING_KEYS)
        .withColumns(
            {
                "market_cents": to_cents("market_price"),
                "mid_cents": to_cents("mid_price"),
            }
        )
        .selectExpr(
            "product_id",
            "sub_type_name AS printing_type",
            "group_id",
            "price_date",
            "market_cents",
            "mid_cents",
        )
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each price, ready to be staged like any raw price."""
    return get_latest_versions(corrections, LANDED_GRAIN, CORRECTION_VERSION)


def upsert_corrections(prices: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Upsert corrections into the raw prices, replacing matching rows and inserting new ones."""
    unchanged_prices = join_lookup(
        prices, latest_corrections, LANDED_GRAIN, "left_anti"
    )
    return unchanged_prices.unionByName(latest_corrections.select(*prices.columns))
