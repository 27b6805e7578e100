-- The live price items of listed sets, dated by the default day.
SELECT * REPLACE (DATE '2025-03-12' AS price_date)
FROM feed_prices p SEMI JOIN listed_sets USING (group_id)
WHERE p.price_date IS NULL
