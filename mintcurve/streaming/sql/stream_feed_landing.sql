-- The price items of every readable archived document.
SELECT * FROM feed_prices WHERE price_date IS NOT NULL
