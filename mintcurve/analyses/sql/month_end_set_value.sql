-- The sum of each printing's last price of the month, per set.
SELECT set_id, month_start, count(*) AS printing_count,
       sum(closing)::DECIMAL(22, 2) AS set_value, max(closing) AS top_price,
       top_price::DOUBLE / nullif(set_value, 0)::DOUBLE AS top_share
FROM (
    SELECT set_id, date_trunc('month', price_date)::DATE AS month_start, card_printing_key,
           arg_max(market_price, price_date) AS closing
    FROM movements
    WHERE set_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY set_id, month_start
