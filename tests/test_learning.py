"""Tests for the statistical models using brute-force fits, synthetic data and held-out accuracy."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from mintcurve.learning import curves, noise, queries, tiers
from mintcurve.plans.models import read_models
from mintcurve.runtime import checkpointed, create_local_df
from tests.brute_force import assert_clusters_converged, least_squares_fit
from tests.builders import days_after_release, collect_sorted_rows
from tests.comparison import run_reference_query_as_pandas


def test_age_effects_minimize_squared_error(spark, data_dir):
    rows = run_reference_query_as_pandas(data_dir, "movements").query(
        "bucket_start >= 0 and market_price > 0"
    )
    age_effects = queries.age_effects_panel(spark, data_dir).toPandas()
    rows = rows.merge(
        age_effects, on=["rarity_tier", "bucket_start"], how="left", validate="m:1"
    )
    group_sizes = rows.groupby(["rarity_tier", "bucket_start"]).market_price.transform(
        "size"
    )
    assert (rows.observation_count == group_sizes).all()

    def compute_rss(target: pd.Series, *factors: pd.Series) -> float:
        cells = target.groupby(list(factors)).agg(["size", "mean"]).reset_index()
        fitted = least_squares_fit(list(cells.itertuples(index=False)))
        return (target**2).sum() - (cells["size"] * fitted**2).sum()

    # A tier missing its first bucket has no price index, so its effects are unconstrained in both fits.
    age = (rows.rarity_tier + rows.bucket_start.astype(str)).rename("age")
    controls = rows.card_printing_key, rows.price_date.astype(str).str[:7]
    log_price = np.log(rows.market_price)
    effect = np.log(rows.price_index / 100)
    actual_rss = compute_rss(
        log_price - effect.fillna(0), *controls, age.where(effect.isna(), "")
    )
    assert actual_rss == pytest.approx(compute_rss(log_price, *controls, age), rel=1e-9)


def test_price_model_matches_least_squares_fit(spark, data_dir, tmp_path):
    factors = ["rarity_tier", "printing_type", "set_id", "evolution_stage"]
    rows = run_reference_query_as_pandas(data_dir, "movements").astype(
        dict.fromkeys(factors, str)
    )
    median_prices = rows.groupby(["card_printing_key", *factors]).market_price.median()
    median_prices = median_prices[median_prices > 0]
    fitted = np.exp(
        least_squares_fit([(*k[1:], 1, math.log(p)) for k, p in median_prices.items()])
    )

    results = collect_sorted_rows(
        queries.attribute_price_model(spark, data_dir, str(tmp_path / "effects"))
    )
    assert [row[0] for row in results] == [key[0] for key in median_prices.index]
    expected = np.column_stack([median_prices, fitted, median_prices / fitted])
    np.testing.assert_allclose([row[1:] for row in results], expected, rtol=1e-8)
    effects_df = spark.read.parquet(str(tmp_path / "effects"))
    assert {row.factor for row in effects_df.collect()} == set(factors)


def decay_curve(ages, floor, half_life):
    return floor + (1 - floor) * 0.5 ** (ages / half_life)


def compute_median_ratios(data_dir: str) -> pd.Series:
    rows = run_reference_query_as_pandas(data_dir, "movements").query(
        "bucket_start < 365"
    )
    at_release = rows.query("days_since_set_release == 0 and market_price > 0")
    release_prices = rows.card_printing_key.map(
        at_release.set_index("card_printing_key").market_price
    )
    ratios = (rows.market_price / release_prices).groupby(
        [rows.rarity_tier, rows.days_since_set_release]
    )
    return ratios.median().dropna()


def test_decay_points_match_reference_on_edge_case_prices(spark, awkward_dir):
    points_df = curves.decay_points(read_models(spark, awkward_dir).analysis_rows)
    actual = {(tier, age): ratio for tier, age, ratio in points_df.collect()}
    assert actual and actual == pytest.approx(
        compute_median_ratios(awkward_dir).to_dict()
    )


def test_decay_curves_fit_at_least_as_well_as_grid_search(spark, sample_dir):
    points = compute_median_ratios(sample_dir)
    fits = queries.decay_curve_fit(spark, sample_dir).collect()
    assert {fit.rarity_tier for fit in fits} == set(points.index.get_level_values(0))
    for fit in fits:
        ages, medians = (
            points[fit.rarity_tier].index.to_numpy(),
            points[fit.rarity_tier].to_numpy(),
        )

        def rmse(floor, half_life):
            return np.sqrt(
                ((decay_curve(ages, floor, half_life) - medians) ** 2).mean(axis=-1)
            )

        floors = np.linspace(0, 3, 301)[:, None]
        assert fit.point_count == len(ages)
        assert fit.rmse == pytest.approx(rmse(fit.floor_share, fit.half_life_days))
        assert fit.rmse <= min(
            rmse(floors, half_life).min() for half_life in np.geomspace(1, 365, 200)
        )


def test_recovers_known_curve_parameters_within_bounds(spark):
    true_params = {
        "falls": (0.4, 21.5),
        "rises": (2.5, 300),
        "flat": (1, 10),
        "soars": (9, 1),
    }
    ages = range(0, 360, 9)
    points = [
        (tier, age, decay_curve(age, *params))
        for tier, params in true_params.items()
        for age in ages
    ]
    points += [("thin", age, 1.0) for age in range(29)]
    points_df = create_local_df(
        spark, points, "rarity_tier string, age bigint, ratio double"
    )
    fits = {row[0]: row[2:] for row in curves.fit_decay_curves(points_df).collect()}
    assert fits.keys() == true_params.keys()
    assert fits["falls"] == pytest.approx((0.4, 21.5, 0), abs=1e-9)
    assert fits["rises"] == pytest.approx((2.5, 300, 0), abs=1e-7)
    assert (fits["flat"][0], fits["flat"][2]) == (1, 0)
    assert fits["soars"][:2] == pytest.approx((3, 1))


def test_decay_clusters_cover_cohort_and_converge(spark, data_dir, tmp_path):
    levels = run_reference_query_as_pandas(data_dir, "cohort_levels")
    levels = levels.pivot(
        index="card_printing_key", columns="bucket_start", values="level"
    )
    ratios = levels[(levels > 0).all(axis=1)].pipe(
        lambda df: df[[30, 90, 180]].div(df[0], axis=0)
    )

    results = collect_sorted_rows(
        queries.decay_curve_clusters(spark, data_dir, str(tmp_path / "centres"))
    )
    assert [row[0] for row in results] == list(ratios.index)
    np.testing.assert_allclose([row[1:4] for row in results], ratios)
    assert_clusters_converged(np.log(ratios), *zip(*[row[4:] for row in results]), 4)
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 4


def test_every_priced_printing_gets_a_known_tier(spark, data_dir):
    priced = run_reference_query_as_pandas(data_dir, "observations").query(
        "has_market_price"
    )
    suggestions = queries.suggest_rarity_tiers(spark, data_dir).toPandas()
    assert sorted(suggestions.card_printing_key) == sorted(
        set(priced.card_printing_key)
    )
    assert set(suggestions.suggested_tier) <= set(priced.rarity_tier) - {"unmapped"}
    assert suggestions.confidence.between(0, 1).all()


def test_tier_suggestions_beat_majority_baseline(spark, sample_dir, tmp_path):
    path = str(tmp_path / "accuracy")
    score = tiers.held_out_accuracy(
        queries.suggest_rarity_tiers(spark, sample_dir, path)
    )
    assert spark.read.parquet(path).collect() == [score]
    assert score.accuracy > score.baseline + 0.1


def test_tier_suggestions_have_no_label_leakage(spark, awkward_dir):
    features = checkpointed(
        tiers.printing_features(read_models(spark, awkward_dir).observations)
    )
    product_id = (
        features.groupBy("product_id").count().where("count > 1").first().product_id
    )

    def get_suggestions(label: str, predicate: str = "true") -> list[tuple]:
        tier_expr = (
            f"if(product_id = {product_id}, '{label}', rarity_tier) AS rarity_tier"
        )
        relabelled_df = features.where(predicate).selectExpr(
            "* EXCEPT (rarity_tier)", tier_expr
        )
        suggestions_df = tiers.suggest_tiers(relabelled_df).where(
            f"product_id = {product_id}"
        )
        return collect_sorted_rows(
            suggestions_df, "suggested_tier", "round(confidence, 9)"
        )

    assert (
        get_suggestions("unmapped")
        == get_suggestions("base")
        == get_suggestions("a tier of its own")
    )
    assert set(get_suggestions("base", predicate=f"product_id = {product_id}")) == {
        (None, None)
    }


def test_detects_and_classifies_injected_price_jumps(spark):
    rng = random.Random(10)
    rows, expected = [], {}
    for product_id in range(60):
        price = rng.choice([30, 400, 25_000])
        volatility = rng.choice([0, 0.01, 0.04])
        spike_start = rng.randrange(15, 45)
        step_day = rng.randrange(60, 100)
        spike_days = rng.randint(1, 3)
        step_factor = rng.choice([0.4, 2.5])
        expected[product_id, days_after_release(spike_start)] = "relisting_noise"
        expected[product_id, days_after_release(step_day)] = "repricing"
        expected[product_id, days_after_release(119)] = "undecided"
        for age in range(120):
            price *= math.exp(rng.gauss(0, volatility)) * (
                step_factor if age == step_day else 1
            )
            is_spike = spike_start <= age < spike_start + spike_days or age == 119
            rows.append(
                (
                    product_id,
                    "Normal",
                    days_after_release(age),
                    round(price * (6 if is_spike else 1)),
                )
            )
    # Negative cases: one-cent moves, a highly volatile series, drift across a long gap, and a single row.
    rows += [
        (60, "Normal", days_after_release(age), 1 + (age % 17 == 0))
        for age in range(120)
    ]
    rows += [
        (61, "Normal", days_after_release(age), round(500 * rng.lognormvariate(0, 1)))
        for age in range(120)
    ]
    rows += [
        (62, "Normal", days_after_release(age), 100 if age < 20 else 200)
        for age in [*range(20), 300, 301]
    ]
    rows += [(63, "Normal", days_after_release(0), 0)]

    schema = (
        "product_id bigint, printing_type string, price_date date, market_cents bigint"
    )
    prices_df = create_local_df(spark, rows, schema)
    keys_df = prices_df.selectExpr(
        "md5(product_id || '-Normal') AS card_printing_key", "product_id"
    )
    jumps_df = noise.classify_jumps(prices_df).join(
        keys_df.distinct(), "card_printing_key"
    )
    assert {
        (j.product_id, j.price_date): j.verdict for j in jumps_df.collect()
    } == expected


def test_noise_detector_handles_edge_case_prices(spark, awkward_dir):
    jumps = queries.relisting_noise_detector(spark, awkward_dir).toPandas()
    assert len(jumps) > 0
    assert np.isfinite(jumps.surprise).all()
    assert not jumps.duplicated(["card_printing_key", "price_date"]).any()
