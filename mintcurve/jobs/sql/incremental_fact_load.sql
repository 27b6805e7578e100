-- Three loads at the default times, each taking the dates after the newest one loaded before it.
WITH arrivals AS (
    SELECT DISTINCT f.*, landed_at
    FROM daily_price_fact f
    JOIN card_prices p
        ON md5(product_id || '-' || sub_type_name) = card_printing_key
       AND p.price_date = f.price_date
), first_run AS (
    SELECT *, 1 AS load_run FROM arrivals WHERE landed_at < DATE '2024-08-20'
), second_run AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT *, 2 FROM arrivals
    WHERE landed_at < DATE '2025-01-01'
      AND (price_date > (SELECT max(price_date) FROM first_run)) IS NOT false
), third_run AS (
    SELECT * FROM second_run
    UNION ALL
    SELECT *, 3 FROM arrivals
    WHERE (price_date > (SELECT max(price_date) FROM second_run)) IS NOT false
)
SELECT * EXCLUDE (landed_at) FROM third_run
