-- Jumps across gaps that would be out of bounds as daily moves.
SELECT card_printing_key, price_date, days_since_prev_observation, prev_day_price, market_price,
       round(((market_price - prev_day_price) * 100)::DOUBLE * 1000000
             / nullif(prev_day_price * 100, 0)::DOUBLE) / 10000 AS apparent_change,
       is_move_material
FROM price_metrics
WHERE days_since_prev_observation > 1 AND (apparent_change < -99 OR apparent_change > 1000)
