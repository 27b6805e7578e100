-- The price items of all readable documents. Live ones have no date.
SELECT archive_date AS price_date, (item ->> 'productId')::BIGINT AS product_id, group_id,
       item ->> 'subTypeName' AS sub_type_name,
       (item ->> 'lowPrice')::DOUBLE AS low_price,
       (item ->> 'midPrice')::DOUBLE AS mid_price,
       (item ->> 'highPrice')::DOUBLE AS high_price,
       (item ->> 'marketPrice')::DOUBLE AS market_price,
       (item ->> 'directLowPrice')::DOUBLE AS direct_low_price
FROM feed_items
WHERE endpoint = 'prices'
