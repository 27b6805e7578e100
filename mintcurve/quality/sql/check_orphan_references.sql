-- Ids that children hold and no parent has.
SELECT 'product_to_set' AS relationship, group_id AS missing_id, count(*) AS child_rows
FROM card_products ANTI JOIN card_sets USING (group_id)
WHERE group_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'price_to_product', product_id, count(*)
FROM stage_prices ANTI JOIN card_products USING (product_id)
GROUP BY ALL
