"""Build the printing dimension from staged products.

Set, release date and rarity tier are all product attributes. They are resolved once per product
in the *catalog*, which is joined to both the dimension and the facts. The facts therefore need
no second pass over the prices to determine which printings exist.
"""

from pyspark.sql import DataFrame

from mintcurve.functions.keys import PRINTING_COLUMNS, printing_key
from mintcurve.operators.joins import join_lookup
from mintcurve.plans.relations import select_published_columns

UNMAPPED_TIER = "unmapped"


def apply_overrides(
    sets: DataFrame, overrides: DataFrame, null_clears_date: bool = False
) -> DataFrame:
    """Add ``set_release_date``, ``is_set_cohort_eligible`` and ``has_override`` to staged sets.

    An override with a null date falls back to the published date. With ``null_clears_date``, it
    sets the release date to null instead.
    """
    override_values = overrides.selectExpr(
        "set_id",
        "set_release_date AS _date",
        "is_cohort_eligible AS _eligible",
        "true AS _found",
    )
    override_condition = "_found" if null_clears_date else "_date IS NOT NULL"
    return sets.join(override_values, "set_id", "left").selectExpr(
        *sets.columns,
        f"if({override_condition}, _date, set_published_date) AS set_release_date",
        "coalesce(_eligible, true) AS is_set_cohort_eligible",
        "_found IS NOT NULL AS has_override",
    )


def join_sets(products: DataFrame, sets: DataFrame) -> DataFrame:
    """Build the catalog by left joining staged products to the sets from :func:`apply_overrides`.

    Both sides must have unique ids. A product with no matching set is kept with a null set and
    release date, and is treated as cohort-eligible.
    """
    set_lookup = sets.selectExpr("* EXCEPT (source_modified_at)", "set_id AS group_id")
    catalog = join_lookup(products, set_lookup, ["group_id"], "left").drop("group_id")
    return catalog.fillna({"is_set_cohort_eligible": True})


def exclude_sealed(df: DataFrame) -> DataFrame:
    """Filter out sealed products, keeping only single cards."""
    return df.filter("NOT is_sealed_product")


def map_tiers(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``rarity_tier`` and ``is_analysis_eligible`` by exact match on rarity.

    A rarity missing from the lookup is marked unmapped and excluded from analysis until reviewed.
    """
    defaults = {"rarity_tier": UNMAPPED_TIER, "is_analysis_eligible": False}
    return (
        df.drop(*defaults)
        .join(tiers.drop("card_count"), "rarity", "left")
        .fillna(defaults)
    )


def join_products(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join the catalog on ``product_id``, dropping rows with no matching product."""
    return join_lookup(df, catalog, ["product_id"])


def distinct_printings(prices: DataFrame) -> DataFrame:
    """Return the distinct printings in the staged prices. The catalog does not list printings."""
    return (
        prices.select(*PRINTING_COLUMNS)
        .distinct()
        .select(printing_key(), *PRINTING_COLUMNS)
    )


def card_printings(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalogued printing that has a price row, including sealed products."""
    return select_published_columns(
        "card_printings", join_products(distinct_printings(prices), catalog)
    )


def printing_dimension(printings: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return the single cards from :func:`card_printings` with their rarity tier."""
    return select_published_columns(
        "printing_dimension", map_tiers(exclude_sealed(printings), tiers)
    )
