-- The price rows that name a printing. Going through text rounds the shortest decimal form.
SELECT md5(product_id || '-' || sub_type_name) AS card_printing_key,
       price_date, product_id, group_id, sub_type_name AS printing_type,
       TRY_CAST(COLUMNS('.*_price$')::VARCHAR AS DECIMAL(12, 2))
FROM card_prices
WHERE product_id IS NOT NULL AND sub_type_name IS NOT NULL
