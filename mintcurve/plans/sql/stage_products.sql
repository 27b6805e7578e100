-- The landed products, with the greatest value of each modelled attribute.
SELECT product_id, group_id, product_name, clean_name AS product_name_clean, product_url, image_url,
       TRY_CAST(modified_on AS TIMESTAMP) AS source_modified_at,
       card_number, rarity, card_type, evolution_stage,
       TRY_CAST(regexp_extract(hp_text, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS hp,
       card_text,
       coalesce(card_number, rarity) IS NULL AS is_sealed_product
FROM card_products
LEFT JOIN (
    SELECT product_id,
           max(attribute_value) FILTER (attribute_name = 'Number') AS card_number,
           max(attribute_value) FILTER (attribute_name = 'Rarity') AS rarity,
           max(attribute_value) FILTER (attribute_name = 'CardType') AS card_type,
           max(attribute_value) FILTER (attribute_name = 'Stage') AS evolution_stage,
           max(attribute_value) FILTER (attribute_name = 'HP') AS hp_text,
           max(attribute_value) FILTER (attribute_name = 'Card Text') AS card_text
    FROM product_attributes
    GROUP BY product_id
) USING (product_id)
