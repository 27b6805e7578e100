"""Layers, schemas and upstream dependencies of the eight published relations."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mintcurve.functions.money import MONEY
from mintcurve.sources.schemas import PRICE_COLUMNS


@dataclass(frozen=True)
class Relation:
    """A published relation. ``schema`` is a DDL string of column names and types."""

    layer: str
    reads: tuple[str, ...]
    schema: str

    @property
    def columns(self) -> list[str]:
        return re.findall(r"(\w+) \w", self.schema)


_PRICES = ", ".join(f"{name} {MONEY}" for name in PRICE_COLUMNS)

RELATIONS = {
    "stage_sets": Relation(
        "staging",
        ("card_sets",),
        """set_id bigint, set_name string, set_abbreviation string, is_supplemental boolean,
        set_published_date date, source_modified_at timestamp_ntz""",
    ),
    "stage_products": Relation(
        "staging",
        ("card_products", "product_attributes"),
        """product_id bigint, group_id bigint, product_name string, product_name_clean string,
        product_url string, image_url string, source_modified_at timestamp_ntz,
        card_number string, rarity string, card_type string, evolution_stage string, hp int,
        card_text string, is_sealed_product boolean""",
    ),
    "stage_prices": Relation(
        "staging",
        ("card_prices",),
        f"""card_printing_key string, price_date date, product_id bigint, group_id bigint,
        printing_type string, {_PRICES}""",
    ),
    "card_printings": Relation(
        "intermediate",
        ("stage_sets", "stage_products", "stage_prices"),
        """card_printing_key string, product_id bigint, printing_type string, product_name string,
        product_name_clean string, card_number string, rarity string, card_type string,
        evolution_stage string, hp int, is_sealed_product boolean, product_url string,
        image_url string, set_id bigint, set_name string, set_abbreviation string,
        set_release_date date, is_set_cohort_eligible boolean, is_supplemental boolean""",
    ),
    "price_snapshots": Relation(
        "intermediate",
        ("card_printings",),
        f"""card_printing_key string, price_date date, product_id bigint, printing_type string,
        {_PRICES}, is_sealed_product boolean, is_set_cohort_eligible boolean,
        days_since_set_release bigint, has_market_price boolean""",
    ),
    "printing_dimension": Relation(
        "marts",
        ("card_printings",),
        """card_printing_key string, product_id bigint, printing_type string, product_name string,
        product_name_clean string, card_number string, rarity string, rarity_tier string,
        is_analysis_eligible boolean, card_type string, evolution_stage string, hp int,
        set_id bigint, set_name string, set_abbreviation string, set_release_date date,
        is_set_cohort_eligible boolean, is_supplemental boolean, product_url string,
        image_url string""",
    ),
    "daily_price_fact": Relation(
        "marts",
        ("price_snapshots", "printing_dimension"),
        f"""card_printing_key string, price_date date, {_PRICES}, has_market_price boolean,
        days_since_set_release bigint, is_set_cohort_eligible boolean, is_presale boolean""",
    ),
    "price_metrics": Relation(
        "marts",
        ("daily_price_fact",),
        f"""card_printing_key string, price_date date, market_price {MONEY},
        days_since_set_release bigint, is_set_cohort_eligible boolean, prev_day_price {MONEY},
        prev_week_price {MONEY}, moving_avg_7d double, moving_avg_30d double,
        running_peak_price {MONEY}, observation_number bigint, pct_change_1d double,
        pct_change_7d double, pct_below_running_peak double, is_move_material boolean,
        days_since_prev_observation bigint, is_consecutive_day boolean""",
    ),
}


def select_published_columns(name: str, df: DataFrame) -> DataFrame:
    """Select the relation's published columns in schema order."""
    return df.selectExpr(*RELATIONS[name].columns)
