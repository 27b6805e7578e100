-- The first fate that applies to each landed price row, counted per set.
SELECT group_id, fate, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY group_id) AS share
FROM (
    SELECT p.group_id,
           CASE WHEN p.card_printing_key IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY p.card_printing_key, p.price_date) > 1
                    THEN 'repeat'
                WHEN c.product_id IS NULL THEN 'uncatalogued'
                WHEN c.is_sealed_product THEN 'sealed'
                WHEN NOT o.is_analysis_eligible THEN 'ineligible'
                WHEN o.is_presale THEN 'presale'
                WHEN o.market_price IS NULL THEN 'unpriced'
                ELSE 'analysed' END AS fate
    FROM (SELECT *, md5(product_id || '-' || sub_type_name) AS card_printing_key FROM card_prices) p
    LEFT JOIN product_catalog c ON c.product_id = p.product_id
    LEFT JOIN observations o USING (card_printing_key, price_date)
)
GROUP BY group_id, fate
