-- Every landed row that fails a source check, with the first reason that applies.
SELECT * FROM (
    SELECT 'card_prices' AS source_table,
           CASE WHEN product_id IS NULL OR sub_type_name IS NULL THEN 'null_key'
                WHEN sub_type_name NOT IN ('Normal', 'Reverse Holofoil', 'Holofoil', '1st Edition',
                     'Unlimited', '1st Edition Holofoil', 'Unlimited Holofoil') THEN 'unknown_type'
                WHEN row_number() OVER (PARTITION BY product_id, sub_type_name, price_date) > 1
                     THEN 'repeat' END AS reason,
           group_id, product_id, sub_type_name, price_date, market_price
    FROM card_prices
    UNION ALL BY NAME
    SELECT 'card_products' AS source_table,
           CASE WHEN group_name IS NULL THEN 'no_set'
                WHEN row_number() OVER (PARTITION BY product_id) > 1 THEN 'repeat' END AS reason,
           group_id, product_id
    FROM card_products LEFT JOIN card_sets USING (group_id)
    UNION ALL BY NAME
    SELECT 'card_sets' AS source_table, 'null_name' AS reason, group_id
    FROM card_sets WHERE group_name IS NULL
)
WHERE reason IS NOT NULL
