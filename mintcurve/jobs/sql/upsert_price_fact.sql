-- The fact, with the latest correction of each single-card printing and day in place.
WITH batch AS (
    SELECT card_printing_key, price_date,
           low_price, mid_price, high_price, market_price, direct_low_price,
           market_price IS NOT NULL AS has_market_price,
           price_date - set_release_date AS days_since_set_release, is_set_cohort_eligible,
           (price_date < set_release_date) IS true AS is_presale
    FROM stream_correction_upsert
    JOIN (SELECT correction_id, product_id FROM price_corrections) USING (correction_id)
    JOIN product_catalog USING (product_id)
    WHERE NOT is_sealed_product
)
SELECT *, 'kept' AS origin
FROM daily_price_fact ANTI JOIN batch USING (card_printing_key, price_date)
UNION ALL
SELECT *, 'replaced' FROM batch SEMI JOIN daily_price_fact USING (card_printing_key, price_date)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN daily_price_fact USING (card_printing_key, price_date)
