-- Printings and days that are staged more than once.
SELECT product_id, printing_type, price_date, count(*) AS row_count
FROM stage_prices
GROUP BY ALL
HAVING row_count > 1
