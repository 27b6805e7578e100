-- Every catalogued printing and day, with its age since release.
SELECT DISTINCT card_printing_key, price_date, product_id, printing_type,
       low_price, mid_price, high_price, market_price, direct_low_price,
       is_sealed_product, is_set_cohort_eligible,
       price_date - set_release_date AS days_since_set_release,
       market_price IS NOT NULL AS has_market_price
FROM stage_prices
JOIN card_printings USING (card_printing_key, product_id, printing_type)
