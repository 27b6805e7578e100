-- The products that differ between the landed catalog and the feed's.
WITH landed AS (
    SELECT product_id, true AS was_there, max(group_id) AS old_group_id,
           max(product_name) AS old_name, max(rarity) AS old_rarity
    FROM stage_products
    GROUP BY product_id
), fresh AS (
    SELECT product_id, true AS is_there, max(group_id) AS new_group_id,
           max(product_name) AS new_name,
           max(attribute_value) FILTER (attribute_name = 'Rarity') AS new_rarity
    FROM ingest_catalog LEFT JOIN flatten_product_attributes USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT product_id,
       CASE WHEN was_there AND is_there THEN 'changed' WHEN is_there THEN 'added'
            ELSE 'removed' END AS change_kind,
       old_group_id, new_group_id, old_name, new_name, old_rarity, new_rarity,
       ifnull(price_rows, 0) AS price_rows
FROM landed
FULL JOIN fresh USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS price_rows FROM card_prices GROUP BY ALL)
    USING (product_id)
WHERE (was_there, old_group_id, old_name, old_rarity)
      IS DISTINCT FROM (is_there, new_group_id, new_name, new_rarity)
