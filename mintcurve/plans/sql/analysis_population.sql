-- The fact rows that are eligible, released and priced.
SELECT card_printing_key, price_date, market_price, days_since_set_release, is_set_cohort_eligible
FROM observations
WHERE is_analysis_eligible AND has_market_price AND NOT is_presale
