-- Landed price rows, once for each key column that is null.
SELECT 'product_id' AS column_name, price_date, group_id, product_id, sub_type_name, market_price
FROM card_prices WHERE product_id IS NULL
UNION ALL
SELECT 'sub_type_name', price_date, group_id, product_id, sub_type_name, market_price
FROM card_prices WHERE sub_type_name IS NULL
