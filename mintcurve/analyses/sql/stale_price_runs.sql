-- Runs of seven or more metrics rows at one price.
SELECT card_printing_key, min(price_date) AS start_date, max(price_date) AS end_date,
       count(*) AS observation_count, market_price, end_date = max(last_date) AS is_ongoing
FROM (
    SELECT *, max(price_date) OVER (PARTITION BY card_printing_key) AS last_date,
           observation_number - row_number() OVER (
               PARTITION BY card_printing_key, market_price ORDER BY price_date) AS run
    FROM price_metrics
)
GROUP BY card_printing_key, market_price, run
HAVING observation_count >= 7
