-- The checks of the landing and staging layers.
SELECT *, if(target = 'set_published_date', 'warn', 'error') AS severity,
       if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT relation, 'not_null' AS check_kind, target, failures
    FROM (
        SELECT 'card_prices' AS relation, count(*) - count(COLUMNS(['product_id', 'sub_type_name']))
        FROM card_prices
        UNION ALL BY NAME
        SELECT 'card_products' AS relation, count(*) - count(COLUMNS(['product_id']))
        FROM card_products
        UNION ALL BY NAME
        SELECT 'product_attributes' AS relation, count(*) - count(COLUMNS(['product_id']))
        FROM product_attributes
        UNION ALL BY NAME
        SELECT 'card_sets' AS relation, count(*) - count(COLUMNS(['group_id']))
        FROM card_sets
        UNION ALL BY NAME
        SELECT 'stage_prices' AS relation,
               count(*) - count(COLUMNS(['card_printing_key', 'price_date']))
        FROM stage_prices
        UNION ALL BY NAME
        SELECT 'stage_products' AS relation,
               count(*) - count(COLUMNS(['product_id', 'group_id', 'is_sealed_product']))
        FROM stage_products
        UNION ALL BY NAME
        SELECT 'stage_sets' AS relation,
               count(*) - count(COLUMNS(['set_id', 'set_name', 'set_published_date']))
        FROM stage_sets
    ) UNPIVOT (failures FOR target IN (COLUMNS(* EXCLUDE (relation))))
    UNION ALL
    SELECT 'card_products', 'unique', 'product_id', count(*) FROM check_unique_products
    UNION ALL
    SELECT 'card_sets', 'unique', 'group_id', count(group_id)
    FROM (SELECT group_id FROM card_sets GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_products', 'unique', 'product_id', count(product_id)
    FROM (SELECT product_id FROM stage_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_sets', 'unique', 'set_id', count(set_id)
    FROM (SELECT set_id FROM stage_sets GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_prices', 'grain', 'price_date', count(*) FROM check_price_grain
    UNION ALL
    SELECT 'stage_products', 'relationship', 'group_id', count(group_id)
    FROM stage_products ANTI JOIN stage_sets ON group_id = set_id
)
