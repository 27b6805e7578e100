-- A row is late if the rows that landed before it had already reached its date.
SELECT price_date, count(*) AS row_count,
       count(*) FILTER (mark >= price_date) AS late_rows,
       count(DISTINCT group_id) FILTER (mark >= price_date) AS late_sets,
       max(landed_at::DATE - price_date) AS max_delay_days
FROM card_prices
JOIN (
    SELECT landed_at,
           max(max(price_date)) OVER (
               ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM card_prices
    GROUP BY landed_at
) USING (landed_at)
GROUP BY price_date
