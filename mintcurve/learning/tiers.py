"""Suggest tiers for cards whose rarity is missing from the lookup table.

The model is naive Bayes, with a Gaussian likelihood for log price and categorical likelihoods for
the other features. Its sufficient statistics are counts and sums, so a product can be excluded by
subtracting its contribution. Scoring every printing this way gives leave-one-product-out
predictions in one pass, so accuracy on labelled printings is a held-out estimate.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mintcurve.functions.keys import PRINTING_COLUMNS, printing_key
from mintcurve.operators.joins import join_lookup
from mintcurve.operators.reshape import unpivot_attributes
from mintcurve.plans.catalog import UNMAPPED_TIER

# Categorical features. Rarity and eligibility are excluded to avoid target leakage.
TRAITS = {
    "finish": "printing_type",
    "hp_band": "hp div 50",
    "stage": "evolution_stage",
    "element": "card_type",
    "era": "year(set_release_date) div 5",
}

# Pseudo-count used to smooth each tier's feature frequencies towards the overall frequencies.
_PRIOR_PRINTINGS = 20

_LABELLED = f"rarity_tier != '{UNMAPPED_TIER}'"
_MOMENTS = "struct(count(*) AS n, sum(level) AS total, sum(level * level) AS squares)"


def printing_features(observations: DataFrame) -> DataFrame:
    """Return each priced printing's tier, categorical features and mean log price (``level``)."""
    feature_cols = [F.expr(f"{expr} AS {name}") for name, expr in TRAITS.items()]
    return (
        observations.filter("has_market_price")
        .groupBy(*PRINTING_COLUMNS, "rarity_tier", *feature_cols)
        .agg(F.expr("avg(log1p(greatest(market_cents, 0))) AS level"))
    )


def suggest_tiers(features: DataFrame) -> DataFrame:
    """Predict each printing's most likely tier and its probability, training on other products.

    Both are null if no other product is labelled. ``features`` is scanned several times.
    """
    predictions = (
        _log_posteriors(features)
        .groupBy(*PRINTING_COLUMNS)
        .agg(
            F.expr("max(struct(score, tier)) AS top"),
            F.expr("collect_list(score) AS scores"),
        )
    )
    return features.join(predictions, list(PRINTING_COLUMNS), "left").select(
        printing_key(),
        "product_id",
        "rarity_tier",
        F.expr("top.tier AS suggested_tier"),
        F.expr(
            "1 / aggregate(scores, 0D, (sum, s) -> sum + exp(s - top.score)) AS confidence"
        ),
    )


def held_out_accuracy(suggestions: DataFrame) -> Row:
    """Compute ``accuracy`` and the majority-class ``baseline`` over labelled printings."""
    return (
        suggestions.filter(_LABELLED)
        .groupBy("rarity_tier")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(suggested_tier = rarity_tier) AS hits"),
        )
        .selectExpr("sum(hits) / sum(n) AS accuracy", "max(n) / sum(n) AS baseline")
        .first()
    )


def _log_posteriors(features: DataFrame) -> DataFrame:
    """Compute a ``score`` per printing and ``tier``. The lookup bounds the number of tiers."""
    tier_stats = (
        features.filter(_LABELLED)
        .groupBy(F.col("rarity_tier").alias("tier"))
        .agg(F.expr(f"{_MOMENTS} AS whole"))
        .selectExpr("collect_list(struct(tier, whole))")
    )
    product_stats = features.groupBy("product_id").agg(F.expr(f"{_MOMENTS} AS own"))
    candidates = (
        join_lookup(features, product_stats, ["product_id"])
        .join(_trait_counts(features), list(PRINTING_COLUMNS))
        .withColumn("tiers", tier_stats.scalar())
        .selectExpr("*", "inline(tiers)")
        .selectExpr(
            "*", "int(tier = rarity_tier) AS is_own", "whole.n - is_own * own.n AS n"
        )
        .filter("n > 0")
    )
    likelihood = f"""(coalesce(t.by_tier[tier], 0) - is_own * t.own + {_PRIOR_PRINTINGS} * t.share)
                     / (n + {_PRIOR_PRINTINGS})"""
    return candidates.selectExpr(
        *PRINTING_COLUMNS,
        "tier",
        "(whole.total - is_own * own.total) / n AS mean",
        # One pseudo-observation at distance 1 keeps the variance positive for very small tiers.
        "(whole.squares - is_own * own.squares - n * mean * mean + 1) / n AS variance",
        f"aggregate(traits, 0D, (sum, t) -> sum + ln({likelihood})) AS evidence",
        "ln(n) + evidence - ln(variance) / 2 - pow(level - mean, 2) / (2 * variance) AS score",
    )


def _trait_counts(features: DataFrame) -> DataFrame:
    """Compute each printing's feature value frequencies: overall, by tier and within its product."""
    feature_values = features.select(
        *PRINTING_COLUMNS, "rarity_tier", unpivot_attributes(*TRAITS)
    ).selectExpr(
        *PRINTING_COLUMNS,
        "rarity_tier",
        "concat_ws('=', attribute, attribute_value) AS value",
    )
    overall_counts = (
        feature_values.groupBy("value", "rarity_tier")
        .count()
        .groupBy("value")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(rarity_tier, count))) AS by_tier"
            ),
            F.expr(f"sum(count) / {features.count()} AS share"),
        )
    )
    product_counts = feature_values.groupBy("product_id", "value").agg(
        F.expr("count(*) AS own")
    )
    return (
        join_lookup(
            join_lookup(feature_values, overall_counts, ["value"]),
            product_counts,
            ["product_id", "value"],
        )
        .groupBy(*PRINTING_COLUMNS)
        .agg(F.expr("collect_list(struct(by_tier, share, own)) AS traits"))
    )
