-- One row per attribute entry of the products of listed sets.
SELECT product_id, entry ->> 'name' AS attribute_name,
       entry ->> 'displayName' AS attribute_display_name, entry ->> 'value' AS attribute_value
FROM (
    SELECT (item ->> 'productId')::BIGINT AS product_id,
           unnest(json_extract(item, '$.extendedData[*]')) AS entry
    FROM feed_items SEMI JOIN listed_sets USING (group_id)
    WHERE endpoint = 'products'
)
