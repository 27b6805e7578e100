-- One row per single-card printing and day.
SELECT card_printing_key, price_date,
       low_price, mid_price, high_price, market_price, direct_low_price,
       has_market_price, days_since_set_release, is_set_cohort_eligible,
       (days_since_set_release < 0) IS true AS is_presale
FROM price_snapshots
SEMI JOIN printing_dimension USING (card_printing_key)
