"""Explicit schemas for the input tables. Schema inference is never used."""

PRICE_COLUMNS = (
    "low_price",
    "mid_price",
    "high_price",
    "market_price",
    "direct_low_price",
)

_PRICE_ROW_SCHEMA = """
    product_id bigint, group_id bigint, sub_type_name string, low_price double, mid_price double,
    high_price double, market_price double, direct_low_price double, price_date date,
    landed_at timestamp_ntz"""

SCHEMAS = {
    "card_prices": _PRICE_ROW_SCHEMA,
    "price_corrections": f"correction_id bigint, {_PRICE_ROW_SCHEMA}",
    "card_products": """
        product_id bigint, group_id bigint, product_name string, clean_name string,
        product_url string, image_url string, modified_on string""",
    "product_attributes": """
        product_id bigint, attribute_name string, attribute_display_name string,
        attribute_value string""",
    "card_sets": """
        group_id bigint, group_name string, abbreviation string, is_supplemental boolean,
        published_on string, modified_on string""",
    "rarity_tiers": """
        rarity string, card_count int, rarity_tier string, is_analysis_eligible boolean""",
    "release_overrides": """
        set_id bigint, set_release_date date, is_cohort_eligible boolean, set_name string,
        notes string, source_url string""",
    "card_registry": """
        registry_id bigint, set_code string, collector_number string, card_name string,
        artist string, subtypes array<string>,
        legalities struct<standard: string, expanded: string>""",
    "feed_documents": "doc_path string, body string",
    "lookup_files": "file_name string, body string",
}
