-- The sightings, latest price and peak of each staged printing.
SELECT card_printing_key, product_id, printing_type,
       min(price_date) AS first_date, max(price_date) AS last_date,
       max(price_date) FILTER (market_price IS NOT NULL) AS last_priced_date,
       last(market_price ORDER BY price_date) FILTER (market_price IS NOT NULL) AS latest_price,
       max(market_price) AS peak_price
FROM stage_prices
GROUP BY ALL
