-- Rows below the running peak, grouped by the day on which their series next reaches it.
SELECT card_printing_key, min(price_date) AS start_date, max(price_date) AS end_date,
       count(*) AS observation_count, max(running_peak_price) AS peak_price,
       min(market_price) AS trough_price,
       first(price_date ORDER BY market_price, price_date) AS trough_date,
       first(pct_below_running_peak ORDER BY market_price, price_date) AS depth_pct,
       recovered_on
FROM (
    SELECT *, min(price_date) FILTER (market_price = running_peak_price) OVER (
                  PARTITION BY card_printing_key ORDER BY price_date DESC) AS recovered_on
    FROM price_metrics
)
WHERE market_price < running_peak_price
GROUP BY card_printing_key, recovered_on
