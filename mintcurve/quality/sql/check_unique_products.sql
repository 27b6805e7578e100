-- Product ids that are landed more than once.
SELECT product_id, count(*) AS row_count
FROM card_products
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
