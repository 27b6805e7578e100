-- The age of the newest prices at the default clock.
SELECT max(price_date) AS newest_date,
       date_diff('hour', newest_date::TIMESTAMP, TIMESTAMP '2025-03-12 09:00:00') AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 120 THEN 'error'
            WHEN age_hours > 48 THEN 'warn' ELSE 'pass' END AS status
FROM card_prices
