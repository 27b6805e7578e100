-- The latest corrections of each day against the landed market prices.
SELECT price_date, count(*) - count(old.product_id) AS added_rows,
       count(old.product_id) FILTER (new.market_price IS DISTINCT FROM old.market_price)
           AS changed_rows,
       count(*) - added_rows - changed_rows AS unchanged_rows,
       max(abs(round(((new.market_price - old.market_price) * 100)::DOUBLE * 1000000
                     / nullif(old.market_price * 100, 0)::DOUBLE))) / 10000 AS largest_change_pct
FROM stream_correction_upsert new
LEFT JOIN (SELECT DISTINCT * FROM stage_prices) old USING (card_printing_key, price_date)
GROUP BY price_date
