-- The product items of listed sets.
SELECT (item ->> 'productId')::BIGINT AS product_id, (item ->> 'groupId')::BIGINT AS group_id,
       item ->> 'name' AS product_name, item ->> 'cleanName' AS clean_name,
       item ->> 'url' AS product_url, item ->> 'imageUrl' AS image_url,
       item ->> 'modifiedOn' AS modified_on
FROM feed_items SEMI JOIN listed_sets USING (group_id)
WHERE endpoint = 'products'
