-- The attribute names used by the products of each year's sets.
WITH dated AS (
    SELECT *, count(*) OVER (PARTITION BY published_year) AS year_products
    FROM (
        SELECT DISTINCT product_id, year(set_published_date)::INTEGER AS published_year
        FROM card_products JOIN stage_sets ON set_id = group_id
        WHERE set_published_date IS NOT NULL
    )
), uses AS (
    SELECT product_id, attribute_name, count(DISTINCT attribute_value) AS value_count
    FROM product_attributes
    WHERE attribute_name IS NOT NULL
    GROUP BY ALL
)
SELECT published_year, attribute_name, count(*) AS product_count,
       count(*) / max(year_products) AS share,
       count(*) FILTER (value_count > 1) AS conflicting_products,
       attribute_name IN ('Number', 'Rarity', 'CardType', 'Stage', 'HP', 'Card Text') AS is_modelled
FROM dated JOIN uses USING (product_id)
GROUP BY published_year, attribute_name
