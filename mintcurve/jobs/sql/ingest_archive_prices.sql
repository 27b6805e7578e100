-- The archived price items of the default range, less the days with an unreadable document.
SELECT *
FROM feed_prices
ANTI JOIN validate_feed_documents
    ON archive_date = price_date AND category_id = 3 AND status = 'unreadable'
WHERE price_date BETWEEN DATE '2024-02-08' AND DATE '2025-03-11'
