-- Every day of the default range: whether it had landed, and what the feed has for it otherwise.
WITH needed AS (
    SELECT ifnull(archive_date, DATE '2025-03-12') AS price_date,
           status = 'unreadable' OR (status = 'failed' AND archive_date IS NULL) AS is_unusable
    FROM validate_feed_documents
    WHERE category_id = 3
      AND (archive_date IS NOT NULL OR endpoint = 'groups'
           OR (endpoint = 'prices' AND group_id IN (SELECT group_id FROM listed_sets)))
), offered AS (
    SELECT * FROM ingest_archive_prices UNION ALL SELECT * FROM ingest_live_prices
), actions AS (
    SELECT price_date,
           CASE WHEN price_date IN (SELECT price_date FROM card_prices) THEN 'skipped'
                WHEN price_date IN (SELECT price_date FROM needed WHERE is_unusable) THEN 'failed'
                WHEN price_date NOT IN (SELECT price_date FROM offered) THEN 'empty'
                WHEN price_date = DATE '2025-03-12' THEN 'live'
                ELSE 'archive' END AS action
    FROM (SELECT unnest(generate_series(DATE '2024-02-08', DATE '2025-03-12',
                                        INTERVAL 1 DAY))::DATE AS price_date)
), landed AS (
    SELECT price_date, market_price FROM card_prices
    UNION ALL
    SELECT price_date, market_price
    FROM offered JOIN actions USING (price_date)
    WHERE action IN ('live', 'archive')
)
SELECT price_date, action, count(landed.price_date) AS row_count,
       count(market_price) AS priced_count
FROM actions LEFT JOIN landed USING (price_date)
GROUP BY ALL
