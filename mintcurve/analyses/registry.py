"""Enrichment from the card registry, a second catalog that shares no id with the marketplace.

The join keys are set code and collector number. Some cards fail to match, and those are the
atypical ones, so they are kept and reported rather than dropped by the join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from mintcurve.functions.keys import KEY_COLUMN
from mintcurve.functions.text import collector_number, normalize_text, set_code
from mintcurve.operators.joins import join_lookup
from mintcurve.operators.medians import aggregate_with_medians
from mintcurve.plans.catalog import join_products

_ENRICHMENT = ("registry_id", "artist", "subtypes", "standard_legality")


def match_registry(cards: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``match_count``, ``match_status`` and, for unique matches, the registry columns.

    The registry is first aggregated to one row per join key, so the left join neither drops nor
    duplicates cards.
    """
    registry_lookup = (
        registry.withColumn("standard_legality", F.col("legalities.standard"))
        .groupBy(
            set_code("set_code").alias("_code"),
            collector_number("collector_number").alias("_number"),
        )
        .agg(
            F.expr("count(*) AS _matches"),
            *[
                F.expr(f"if(count(*) = 1, first({name}), NULL) AS {name}")
                for name in _ENRICHMENT
            ],
        )
    )
    cards_with_keys = cards.withColumns(
        {
            "_code": set_code("set_abbreviation"),
            "_number": collector_number("card_number"),
        }
    )
    return join_lookup(
        cards_with_keys, registry_lookup, ["_code", "_number"], "left"
    ).selectExpr(
        "* EXCEPT (_code, _number, _matches)",
        "coalesce(_matches, 0) AS match_count",
        """CASE match_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched'
                ELSE 'ambiguous' END AS match_status""",
    )


def enrich_printings(dimension: DataFrame, registry: DataFrame) -> DataFrame:
    """Return all printings, adding artist, subtypes and legality for unique registry matches."""
    return match_registry(dimension, registry).select(
        KEY_COLUMN, "product_id", "set_id", "match_count", "match_status", *_ENRICHMENT
    )


def registry_match_report(
    dimension: DataFrame, registry: DataFrame, threshold: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Count product matches per set and flag failure rates above ``threshold`` as errors."""
    exceeds_threshold = (
        f"failed * {threshold.denominator} > product_count * {threshold.numerator}"
    )
    return (
        match_registry(dimension.dropDuplicates(["product_id"]), registry)
        .groupBy("set_id")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("count_if(match_count = 1) AS matched_count"),
            F.expr("count_if(match_count > 1) AS ambiguous_count"),
            F.expr("count_if(match_count = 0) AS unmatched_count"),
            F.expr("count_if(match_count != 1) AS failed"),
        )
        .selectExpr(
            "* EXCEPT (failed)",
            "failed / product_count AS failure_rate",
            f"if({exceeds_threshold}, 'error', 'pass') AS status",
        )
    )
