-- For each day of a set, the landed days that pass before its next one.
WITH served AS (
    SELECT group_id, price_date AS last_date,
           lead(price_date) OVER (PARTITION BY group_id ORDER BY price_date) AS next_date
    FROM (SELECT DISTINCT group_id, price_date FROM card_prices)
)
SELECT group_id, last_date, next_date, count(*) AS missed_days
FROM served
JOIN (SELECT DISTINCT price_date FROM card_prices)
    ON price_date > last_date AND price_date < ifnull(next_date, DATE 'infinity')
GROUP BY ALL
