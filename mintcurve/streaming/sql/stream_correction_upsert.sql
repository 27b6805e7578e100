-- The latest correction of each printing and day.
SELECT md5(product_id || '-' || sub_type_name) AS card_printing_key, price_date,
       TRY_CAST(COLUMNS('.*_price$')::VARCHAR AS DECIMAL(12, 2)),
       correction_id, count(*) OVER versions AS version_count
FROM price_corrections
WHERE product_id IS NOT NULL AND sub_type_name IS NOT NULL
WINDOW versions AS (PARTITION BY product_id, sub_type_name, price_date)
QUALIFY row_number() OVER (versions ORDER BY landed_at DESC, correction_id DESC) = 1
