-- Released, priced rows of sealed goods and of single cards per set and month.
SELECT set_id, date_trunc('month', price_date)::DATE AS month_start,
       count(DISTINCT card_printing_key) FILTER (is_sealed_product) AS sealed_printings,
       count(DISTINCT card_printing_key) FILTER (NOT is_sealed_product) AS single_printings,
       median(market_price::DOUBLE) FILTER (is_sealed_product) AS sealed_median,
       median(market_price::DOUBLE) FILTER (NOT is_sealed_product) AS single_median,
       sealed_median / nullif(single_median, 0) AS sealed_to_single
FROM price_snapshots
JOIN card_printings USING (card_printing_key, is_sealed_product)
WHERE has_market_price AND ifnull(days_since_set_release, 0) >= 0 AND set_id IS NOT NULL
GROUP BY set_id, month_start
