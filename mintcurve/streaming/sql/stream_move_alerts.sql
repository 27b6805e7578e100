-- The failures of the daily bounds check.
SELECT card_printing_key, price_date, base_price AS prev_day_price, market_price,
       pct_change AS pct_change_1d
FROM check_move_bounds
WHERE metric = 'pct_change_1d'
