"""Data quality check suites for each warehouse layer."""

from mintcurve.functions.keys import (
    KEY_COLUMN,
    KEY_DAY_COLUMNS,
    PRINTING_COLUMNS,
    PRINTING_DAY_COLUMNS,
)
from mintcurve.quality.report import (
    accepted_values,
    unique_grain,
    no_date_gaps,
    not_null,
    relationship,
    unique,
    within_bounds,
)
from mintcurve.quality.rules import DAILY_BOUNDS, PRINTING_TYPES, WEEKLY_BOUNDS

# Landing and staging layers.
SOURCE_CHECKS = (
    not_null("card_prices", "product_id"),
    not_null("card_prices", "sub_type_name"),
    not_null("card_products", "product_id"),
    unique("card_products", "product_id"),
    not_null("product_attributes", "product_id"),
    not_null("card_sets", "group_id"),
    unique("card_sets", "group_id"),
    not_null("stage_prices", KEY_COLUMN),
    not_null("stage_prices", "price_date"),
    unique_grain("stage_prices", PRINTING_DAY_COLUMNS),
    not_null("stage_products", "product_id"),
    not_null("stage_products", "group_id"),
    not_null("stage_products", "is_sealed_product"),
    unique("stage_products", "product_id"),
    relationship("stage_products", "group_id", "stage_sets", on={"set_id": "group_id"}),
    not_null("stage_sets", "set_id"),
    not_null("stage_sets", "set_name"),
    not_null("stage_sets", "set_published_date", severity="warn"),
    unique("stage_sets", "set_id"),
)

# Intermediate and mart layers. Bounds checks only warn because some extreme changes are valid.
MODEL_CHECKS = (
    not_null("card_printings", KEY_COLUMN),
    not_null("card_printings", "product_id"),
    not_null("card_printings", "printing_type"),
    not_null("card_printings", "set_release_date", severity="warn"),
    unique("card_printings", KEY_COLUMN),
    accepted_values("card_printings", "printing_type", PRINTING_TYPES),
    not_null("price_snapshots", KEY_COLUMN),
    not_null("price_snapshots", "price_date"),
    not_null("price_snapshots", "has_market_price"),
    # This view hashes its surrogate key on every read, so check the natural key columns instead.
    unique_grain("price_snapshots", PRINTING_DAY_COLUMNS),
    relationship(
        "price_snapshots",
        KEY_COLUMN,
        "card_printings",
        on=dict(zip(PRINTING_COLUMNS, PRINTING_COLUMNS)),
    ),
    not_null("printing_dimension", KEY_COLUMN),
    not_null("printing_dimension", "printing_type"),
    unique("printing_dimension", KEY_COLUMN),
    not_null("daily_price_fact", KEY_COLUMN),
    not_null("daily_price_fact", "price_date"),
    not_null("daily_price_fact", "is_presale"),
    unique_grain("daily_price_fact", KEY_DAY_COLUMNS),
    relationship(
        "daily_price_fact",
        KEY_COLUMN,
        "printing_dimension",
        on={KEY_COLUMN: KEY_COLUMN},
    ),
    no_date_gaps("daily_price_fact", "price_date"),
    not_null("price_metrics", KEY_COLUMN),
    not_null("price_metrics", "price_date"),
    unique_grain("price_metrics", KEY_DAY_COLUMNS),
    within_bounds("price_metrics", DAILY_BOUNDS),
    within_bounds("price_metrics", WEEKLY_BOUNDS),
)

ALL_CHECKS = SOURCE_CHECKS + MODEL_CHECKS
