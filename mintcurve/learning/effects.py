"""Additive models of log prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.analyses.decay import AGE_EDGES, at_release, in_age_buckets
from mintcurve.analyses.levels import printing_levels
from mintcurve.functions.dates import month_start
from mintcurve.functions.keys import KEY_COLUMN, PRINTING_COLUMNS, printing_key
from mintcurve.operators.least_squares import EFFECTS_SCHEMA, fit_effects, with_fitted
from mintcurve.runtime import checkpointed

PRICE_FACTORS = ("rarity_tier", "printing_type", "set_id", "evolution_stage")


def age_effects_panel(df: DataFrame, edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """Estimate a decay index per tier and age bucket, controlling for card mix and market drift.

    Models the log price of analysis rows as the sum of printing, month and tier-by-age fixed
    effects. Rows that share all three are pre-aggregated, which does not change the fit.
    """
    panel_df = checkpointed(
        in_age_buckets(df.filter("market_cents > 0"), edges, open_ended=True)
        .groupBy(*PRINTING_COLUMNS, month_start(), "rarity_tier", "bucket_start")
        .agg(F.expr("count(*) AS days"), F.expr("avg(ln(market_cents)) AS log_price"))
        .select(
            "*", printing_key(), F.expr("bucket_start || ' ' || rarity_tier AS age")
        )
    )
    effects = fit_effects(
        panel_df, "log_price", [KEY_COLUMN, "month_start", "age"], weight="days"
    )
    return (
        panel_df.groupBy("rarity_tier", "bucket_start", F.col("age").alias("level"))
        .agg(F.expr("sum(days) AS observation_count"))
        .join(effects.filter("factor = 'age'"), "level")
        .withColumn("base", at_release("effect", "rarity_tier", edges))
        .selectExpr(
            "rarity_tier",
            "bucket_start",
            "observation_count",
            "100 * exp(effect - base) AS price_index",
        )
    )


def attribute_price_model(
    df: DataFrame, effects_path: str, factors: Sequence[str] = PRICE_FACTORS
) -> DataFrame:
    """Compare each printing's median price with a price fitted from its set and other attributes.

    Writes the effects, which absorb the intercept, to the new directory ``effects_path``.
    """
    median_prices = printing_levels(df, factors, {"typical_cents": "true"})
    printings = checkpointed(median_prices.filter("typical_cents > 0"))
    fit_effects(printings, "ln(typical_cents / 100)", factors).write.parquet(
        effects_path
    )
    effects = df.sparkSession.read.schema(EFFECTS_SCHEMA).parquet(effects_path)
    return with_fitted(printings, effects, factors).select(
        printing_key(),
        F.expr("typical_cents / 100 AS typical_price"),
        F.expr("exp(fitted) AS fitted_price"),
        F.expr("typical_cents / 100 / exp(fitted) AS price_to_fitted"),
    )
