-- The distinct staged rows per set and week.
SELECT group_id, date_trunc('week', price_date)::DATE AS week_start, count(*) AS observation_count,
       count(DISTINCT price_date) AS days_observed, count(market_price) AS priced_count,
       avg(market_price) AS mean_price, max(market_price) AS max_price
FROM (SELECT DISTINCT * FROM stage_prices)
GROUP BY ALL
