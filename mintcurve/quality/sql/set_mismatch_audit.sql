-- Price rows served under another set than their product's.
SELECT product_id, c.group_id AS catalog_set_id, p.group_id AS served_set_id, count(*) AS row_count,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM card_prices p
JOIN (SELECT DISTINCT product_id, group_id FROM card_products) c USING (product_id)
WHERE c.group_id IS DISTINCT FROM p.group_id
GROUP BY ALL
