"""Tests for the data models' business rules, using hand-computed expected values."""

from datetime import date

import pytest

from mintcurve.plans import facts
from mintcurve.plans.models import Models, read_models
from mintcurve.plans.relations import RELATIONS
from mintcurve.runtime import create_local_df
from tests.builders import (
    make_tables,
    make_attribute,
    make_clean_market,
    days_after_release,
    make_price,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def models_of(spark):
    return lambda **overrides: Models(
        make_tables(spark, make_clean_market(**overrides))
    )


def test_metrics_handle_presale_zero_price_and_gap(models_of):
    prices_by_age = {
        -1: 20,
        0: 10,
        1: 11,
        2: 12,
        3: 9,
        4: 0.5,
        5: 0,
        6: 1,
        7: 12,
        8: None,
        9: 6,
    }
    models = models_of(
        card_prices=[
            make_price(101, days_after_release(age), p)
            for age, p in prices_by_age.items()
        ]
    )
    assert models.daily_price_fact.count() == 11
    assert collect_sorted_rows(
        models.price_metrics,
        "observation_number",
        "round(moving_avg_7d, 6)",
        "pct_change_1d",
        "pct_change_7d",
        "pct_below_running_peak",
        "is_move_material",
        "days_since_prev_observation",
    ) == [
        (1, 10, None, None, 0, False, None),
        (2, 10.5, 10, None, 0, True, 1),
        (3, 11, 9.0909, None, 0, True, 1),
        (4, 10.5, -25, None, -25, True, 1),
        (5, 8.5, -94.4444, None, -95.8333, True, 1),
        (6, 7.083333, -100, None, -100, False, 1),
        (7, 6.214286, None, None, -91.6667, False, 1),
        (8, 6.5, 1100, 20, 0, True, 1),
        (9, 5.785714, None, None, -50, True, 2),
    ]


def test_weekly_change_is_null_when_window_has_gap(models_of):
    prices = [
        make_price(101, days_after_release(age), 1.0 + age)
        for age in range(13)
        if age != 4
    ]
    changes = collect_sorted_rows(
        models_of(card_prices=prices).price_metrics, "price_date", "pct_change_7d"
    )
    assert [price_date for price_date, change in changes if change is not None] == [
        days_after_release(12)
    ]


def test_moving_avg_30d_covers_thirty_observations(models_of):
    prices = [
        make_price(101, days_after_release(2 * n), float(n)) for n in range(1, 32)
    ]
    moving_averages = collect_sorted_rows(
        models_of(card_prices=prices).price_metrics, "price_date", "moving_avg_30d"
    )
    assert moving_averages[-1] == (days_after_release(62), 16.5)


def test_printings_of_one_card_are_separate_series(models_of):
    prices = [
        make_price(101, days_after_release(0), 1.0),
        make_price(101, days_after_release(1), 9.0, sub_type_name="Holofoil"),
    ]
    metrics = models_of(card_prices=prices).price_metrics
    assert collect_sorted_rows(metrics, "observation_number", "prev_day_price") == [
        (1, None),
        (1, None),
    ]


def test_missing_market_price_is_not_imputed(models_of):
    fact = models_of(
        card_prices=[make_price(101, days_after_release(0), None, mid_price=3.0)]
    ).daily_price_fact
    assert collect_sorted_rows(
        fact, "market_price", "has_market_price", "mid_price"
    ) == [(None, False, 3)]


def test_conflicting_duplicates_resolve_to_one_intact_row(models_of):
    versions = [
        make_price(101, days_after_release(0), 1.0, mid_price=9.0),
        make_price(101, days_after_release(0), 2.0, mid_price=None),
    ]
    models = models_of(card_prices=versions * 5)
    assert collect_sorted_rows(
        models.daily_price_fact, "market_price", "mid_price"
    ) in ([(1, 9)], [(2, None)])
    prices_in_cents = collect_sorted_rows(
        models.observations, "market_cents", "mid_cents"
    )
    assert prices_in_cents in ([(100, 900)], [(200, None)])


def test_duplicate_attributes_resolve_to_lexicographic_max(models_of):
    values = [(101, "9"), (101, "10"), (102, "60+")]
    attributes = [
        make_attribute(product_id, "HP", value) for product_id, value in values
    ]
    products = models_of(product_attributes=attributes).stage_products
    assert collect_sorted_rows(products, "product_id", "hp") == [
        (101, 9),
        (102, None),
        (103, None),
    ]


def test_sealed_products_are_excluded_from_marts(models_of):
    models = models_of()
    assert collect_sorted_rows(models.card_printings, "product_id") == [
        (101,),
        (102,),
        (103,),
    ]
    assert collect_sorted_rows(models.printing_dimension, "product_id") == [
        (101,),
        (102,),
    ]


def test_unmapped_rarity_is_kept_in_fact_but_excluded_from_metrics(models_of):
    models = models_of(product_attributes=[make_attribute(101, "Rarity", "plain")])
    tiers = collect_sorted_rows(
        models.printing_dimension, "rarity_tier", "is_analysis_eligible"
    )
    assert tiers == [("unmapped", False)]
    assert (models.daily_price_fact.count(), models.price_metrics.count()) == (3, 0)


def test_release_override_is_ignored_for_unknown_set(models_of):
    models = models_of(
        card_products=[{"product_id": 101, "group_id": 9}],
        release_overrides=[
            {
                "set_id": 9,
                "set_release_date": days_after_release(5),
                "is_cohort_eligible": False,
            }
        ],
    )
    columns = "days_since_set_release", "is_set_cohort_eligible", "is_presale"
    assert set(collect_sorted_rows(models.daily_price_fact, *columns)) == {
        (None, True, False)
    }


@pytest.mark.parametrize(
    "blank_clears, released", [(False, date(2024, 3, 1)), (True, None)]
)
def test_null_override_clears_release_date_only_when_enabled(
    spark, blank_clears, released
):
    market = make_clean_market(
        release_overrides=[{"set_id": 1, "is_cohort_eligible": False}]
    )
    printings = Models(make_tables(spark, market), blank_clears).card_printings
    releases = collect_sorted_rows(
        printings, "set_release_date", "is_set_cohort_eligible"
    )
    assert set(releases) == {(released, False)}


def test_metrics_from_marts_match_metrics_from_landing_tables(spark, awkward_dir):
    models = read_models(spark, awkward_dir)
    mart_metrics = facts.price_metrics(
        models.daily_price_fact, models.printing_dimension
    )
    assert_same_rows(mart_metrics, models.price_metrics)


@pytest.mark.parametrize("name", RELATIONS)
def test_relations_match_declared_schema(spark, models_of, name):
    assert (
        models_of()[name].dtypes
        == create_local_df(spark, [], RELATIONS[name].schema).dtypes
    )
