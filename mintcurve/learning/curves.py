"""First-year price decay: curve fitting per tier and clustering of similar printings."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.analyses.decay import AGE_EDGES, cohort_levels, in_age_buckets
from mintcurve.functions.keys import PRINTING_COLUMNS, printing_key
from mintcurve.operators.clustering import cluster_points
from mintcurve.operators.medians import aggregate_with_medians
from mintcurve.operators.series import SeriesWindow
from mintcurve.runtime import checkpointed, create_local_df

CENTRES_SCHEMA = "cluster_id int, centre array<double>"


def decay_points(df: DataFrame) -> DataFrame:
    """Compute the median ``ratio`` to the release-day price per tier and first-year ``age``."""
    release_price = SeriesWindow(PRINTING_COLUMNS).running(
        "max(if(days_since_set_release = 0, market_cents, NULL))"
    )
    first_year_df = (
        in_age_buckets(df)
        .withColumn("release", release_price)
        .where("release > 0")
        .withColumnRenamed("days_since_set_release", "age")
    )
    return aggregate_with_medians(
        first_year_df,
        ["rarity_tier", "age"],
        medians={"ratio": "market_cents / release"},
        continuous=True,
    )


def fit_decay_curves(
    points: DataFrame,
    min_points: int = 30,
    floor_range: tuple[float, float] = (0, 3),
    half_life_range: tuple[float, float] = (1, 365),
) -> DataFrame:
    """Fit ``floor + (1 - floor) * 0.5 ** (age / half_life)`` to each tier by least squares.

    For a given half-life the optimal floor has a closed form, so only the half-life needs a grid
    search, which is refined around the best value. Each tier has one point per day of age.
    """

    def fit_tier(tier_pdf: pd.DataFrame) -> pd.DataFrame:
        ages = tier_pdf.age.to_numpy()
        drops = 1 - tier_pdf.ratio.to_numpy()
        low, high = half_life_range
        for _ in range(6):
            half_lives = np.geomspace(low, high, 512)
            decay_fractions = 1 - 0.5 ** (ages / half_lives[:, None])
            squared_norms = np.maximum(
                (decay_fractions**2).sum(axis=1), np.finfo(float).tiny
            )
            floors = np.clip(1 - decay_fractions @ drops / squared_norms, *floor_range)
            rmse = np.sqrt(
                ((drops - (1 - floors[:, None]) * decay_fractions) ** 2).mean(axis=1)
            )
            best_idx = rmse.argmin()
            low, high = half_lives.take([best_idx - 1, best_idx + 1], mode="clip")
        half_life = np.clip(half_lives[best_idx], *half_life_range)
        row = (
            tier_pdf.rarity_tier.iloc[0],
            len(tier_pdf),
            floors[best_idx],
            half_life,
            rmse[best_idx],
        )
        return pd.DataFrame([row])

    schema = """rarity_tier string, point_count bigint, floor_share double,
                half_life_days double, rmse double"""
    curves = points.groupBy("rarity_tier").applyInPandas(fit_tier, schema)
    return curves.where(f"point_count >= {min_points}")


def decay_curve_clusters(
    df: DataFrame, centres_path: str, k: int = 4, edges: Sequence[int] = AGE_EDGES
) -> DataFrame:
    """Cluster cohort printings by the log ratios of later price levels to the release level.

    Writes the cluster centres to ``centres_path``, which must not already exist.
    """
    ratios = {
        f"ratio_{start}": f"level_{start} / level_{edges[0]}" for start in edges[1:-1]
    }
    features = checkpointed(
        cohort_levels(df, edges)
        .select(
            printing_key(),
            *[F.expr(ratio).alias(name) for name, ratio in ratios.items()],
        )
        .where(" AND ".join(f"{name} > 0" for name in ratios))
        .withColumn("point", F.array(*[F.ln(name) for name in ratios]))
    )
    assignments, centres = cluster_points(features, "point", k)
    centres_df = create_local_df(df.sparkSession, enumerate(centres), CENTRES_SCHEMA)
    centres_df.write.parquet(centres_path)
    return assignments.drop("point")
