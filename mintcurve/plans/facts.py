"""Build the daily price fact table and its price movement metrics from staged prices."""

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.functions.dates import days_between
from mintcurve.functions.keys import (
    KEY_COLUMN,
    PRINTING_COLUMNS,
    PRINTING_DAY_COLUMNS,
    pack_key,
    printing_key,
    unpack_key,
)
from mintcurve.functions.money import money_to_cents, cents_to_money
from mintcurve.operators.layout import deduplicate_with_minimal_shuffle
from mintcurve.operators.series import (
    SeriesWindow,
    change_over,
    drawdown,
    is_consecutive,
    is_material,
)
from mintcurve.plans.catalog import join_products, exclude_sealed
from mintcurve.plans.relations import select_published_columns

# A price move is material if the previous price is at least this amount.
MATERIALITY_FLOOR = Decimal("1.00")

RELEASED_AND_PRICED = "has_market_price AND NOT is_presale"

# The only catalog columns required by the snapshots and the fact table.
CATALOG_COLUMNS = (
    "product_id",
    "is_sealed_product",
    "set_release_date",
    "is_set_cohort_eligible",
)


def deduplicate_prices(prices: DataFrame, in_place: bool = False) -> DataFrame:
    """Deduplicate staged prices to one row per printing and day.

    This is an aggregation, so duplicates are combined map-side however many there are. The key
    column is dropped, to be recomputed after the last shuffle. With ``in_place``, duplicates are
    detected eagerly and the remaining rows are not shuffled.
    """
    if in_place:
        return deduplicate_with_minimal_shuffle(
            prices.drop(KEY_COLUMN), ["price_date", *PRINTING_COLUMNS]
        )
    return prices.drop(KEY_COLUMN).dropDuplicates(list(PRINTING_DAY_COLUMNS))


def with_age_and_flags(df: DataFrame, price: str = "market_price") -> DataFrame:
    """Add the signed days since set release and the ``has_market_price`` and ``is_presale`` flags.

    Zero is a valid price. Rows dated on release day or with an unknown age are not presale.
    """
    return df.withColumns(
        {
            "days_since_set_release": days_between("set_release_date", "price_date"),
            "has_market_price": F.expr(f"{price} IS NOT NULL"),
            "is_presale": F.expr("coalesce(price_date < set_release_date, false)"),
        }
    )


def price_snapshots(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per catalogued printing and day, including sealed products."""
    joined = join_products(deduplicate_prices(prices), catalog).withColumn(
        KEY_COLUMN, printing_key()
    )
    return select_published_columns("price_snapshots", with_age_and_flags(joined))


def build_fact_rows(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build single-card fact rows with all price and catalog columns, without deduplicating."""
    joined = join_products(prices, exclude_sealed(catalog)).withColumn(
        KEY_COLUMN, printing_key()
    )
    return with_age_and_flags(joined)


def daily_price_fact(
    prices: DataFrame, catalog: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return one row per single-card printing and day, even if presale, unpriced or ineligible."""
    return select_published_columns(
        "daily_price_fact",
        build_fact_rows(deduplicate_prices(prices, in_place), catalog),
    )


def restrict_to_dimension(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Keep only rows whose printing exists in the dimension."""
    return df.join(dimension.select(KEY_COLUMN), KEY_COLUMN, "left_semi")


def analysis_population(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the eligible, released and priced fact rows used to compute metrics."""
    eligible = dimension.filter("is_analysis_eligible")
    return restrict_to_dimension(fact.filter(RELEASED_AND_PRICED), eligible)


def with_price_metrics(
    df: DataFrame,
    key: Sequence[str] = PRINTING_COLUMNS,
    materiality_floor: Decimal = MATERIALITY_FLOOR,
) -> DataFrame:
    """Add lags, moving averages, percent changes, running peak and drawdown to analysis rows."""
    series = SeriesWindow(key)
    windowed = df.withColumns(
        {
            "prev_day_cents": series.earlier_value(1),
            "days_since_prev_observation": series.days_spanned(1),
            "observation_number": series.observation_number(),
            "_week_cents": series.earlier_value(7),
            "_week_span": series.days_spanned(7),
            "_peak_cents": series.running_peak(),
            "_sum_cents": series.running_sum(),
        }
    )
    moving_avg = partial(
        series.moving_average, running_sum="_sum_cents", number="observation_number"
    )
    return windowed.withColumns(
        {
            # Recompute the price from cents so the sort does not have to carry both columns.
            "market_price": cents_to_money("market_cents"),
            "prev_day_price": cents_to_money("prev_day_cents"),
            "prev_week_price": cents_to_money("_week_cents"),
            "running_peak_price": cents_to_money("_peak_cents"),
            "moving_avg_7d": moving_avg(7, unit=100),
            "moving_avg_30d": moving_avg(30, unit=100),
            "pct_change_1d": change_over(
                1, "market_cents", "prev_day_cents", "days_since_prev_observation"
            ),
            "pct_change_7d": change_over(
                7, "market_cents", "_week_cents", "_week_span"
            ),
            "pct_below_running_peak": drawdown("market_cents", "_peak_cents"),
            "is_move_material": is_material(
                "prev_day_cents", math.ceil(materiality_floor * 100)
            ),
            "is_consecutive_day": is_consecutive("days_since_prev_observation"),
        }
    ).drop("_week_cents", "_week_span", "_peak_cents", "_sum_cents")


def price_metrics(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute price movement metrics from the fact table."""
    population = analysis_population(pack_key(fact), pack_key(dimension))
    metrics = with_price_metrics(
        population.withColumn("market_cents", money_to_cents("market_price")),
        key=[KEY_COLUMN],
    )
    return select_published_columns("price_metrics", unpack_key(metrics))
