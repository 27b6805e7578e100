-- Means over the last 7 and 30 calendar days.
SELECT card_printing_key, price_date, moving_avg_7d, moving_avg_30d,
       avg(market_price) OVER last_7 AS calendar_avg_7d,
       avg(market_price) OVER last_30 AS calendar_avg_30d,
       count(*) OVER last_7 AS rows_in_7d, count(*) OVER last_30 AS rows_in_30d
FROM price_metrics
WINDOW last_7 AS (
           PARTITION BY card_printing_key ORDER BY price_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (
           PARTITION BY card_printing_key ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING)
