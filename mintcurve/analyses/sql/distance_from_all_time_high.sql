-- The last metrics row of each printing, with the first day of its peak.
SELECT card_printing_key, price_date AS latest_date, market_price AS latest_price,
       first(price_date) OVER (
           PARTITION BY card_printing_key ORDER BY market_price DESC, price_date) AS peak_date,
       running_peak_price AS peak_price, latest_date - peak_date AS days_since_peak,
       pct_below_running_peak AS pct_below_peak
FROM price_metrics
QUALIFY price_date = max(price_date) OVER (PARTITION BY card_printing_key)
