"""Entry points that fit the statistical models to the tables in a data directory.

Fitted parameters and held-out accuracy are written to the given path, or by default to a new
directory under ``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from mintcurve.learning import curves, effects, noise, tiers
from mintcurve.plans.models import filter_analysis_rows, read_models
from mintcurve.runtime import checkpointed, new_scratch_path, create_local_df

log = logging.getLogger(__name__)


def _analysed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_analysis_rows(read_models(spark, data_dir).series)


def age_effects_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price decay by tier and age, controlling for printing and month effects."""
    return effects.age_effects_panel(_analysed_series(spark, data_dir))


def attribute_price_model(
    spark: SparkSession, data_dir: str, effects_path: str | None = None
) -> DataFrame:
    """Compare each printing's median price with one fitted from its tier, type, set and stage."""
    path = effects_path or new_scratch_path(spark, "price-effects")
    return effects.attribute_price_model(_analysed_series(spark, data_dir), path)


def decay_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each tier's price floor, as a fraction of release price, and its decay half-life."""
    return curves.fit_decay_curves(
        curves.decay_points(_analysed_series(spark, data_dir))
    )


def decay_curve_clusters(
    spark: SparkSession, data_dir: str, centres_path: str | None = None
) -> DataFrame:
    """Group printings into four clusters by first-year decay curve, regardless of rarity."""
    path = centres_path or new_scratch_path(spark, "decay-centres")
    return curves.decay_curve_clusters(_analysed_series(spark, data_dir), path)


def suggest_rarity_tiers(
    spark: SparkSession, data_dir: str, accuracy_path: str | None = None
) -> DataFrame:
    """Predict each priced printing's tier from other products, without modifying the lookup."""
    features = checkpointed(
        tiers.printing_features(read_models(spark, data_dir).observations)
    )
    suggestions = checkpointed(tiers.suggest_tiers(features))
    metrics = tiers.held_out_accuracy(suggestions)
    path = accuracy_path or new_scratch_path(spark, "tier-accuracy")
    create_local_df(spark, [metrics], "accuracy double, baseline double").write.parquet(
        path
    )
    log.info(
        "held-out accuracy %s, against %s for the commonest tier; see %s",
        *metrics,
        path
    )
    return suggestions


def relisting_noise_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier jumps in each price series and classify them as noise or repricing."""
    return noise.classify_jumps(_analysed_series(spark, data_dir))
