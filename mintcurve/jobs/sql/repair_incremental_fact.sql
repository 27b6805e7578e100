-- Each day of the full fact against what the incremental loads had of it.
SELECT price_date, count(load_run) AS rows_before, count(*) AS rows_after,
       sum(f.market_price)::DECIMAL(22, 2) AS market_price_total,
       rows_before < rows_after AS was_reloaded
FROM daily_price_fact f
LEFT JOIN incremental_fact_load USING (card_printing_key, price_date)
GROUP BY price_date
