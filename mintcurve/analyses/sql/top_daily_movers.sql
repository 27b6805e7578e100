-- The ten largest material moves of each day and direction.
SELECT price_date, if(pct_change_1d > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY price_date, direction ORDER BY abs(pct_change_1d) DESC, card_printing_key
       )::INTEGER AS place,
       card_printing_key, product_name, printing_type, prev_day_price, market_price, pct_change_1d
FROM movements
WHERE is_move_material AND pct_change_1d != 0
QUALIFY place <= 10
