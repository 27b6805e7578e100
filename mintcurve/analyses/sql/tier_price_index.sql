-- The running product of each tier's daily geometric mean price ratio.
SELECT *, 100 * product(daily_link) OVER (PARTITION BY rarity_tier ORDER BY price_date)
              AS index_level
FROM (
    SELECT rarity_tier, price_date, count(ratio) AS matched_count,
           ifnull(geomean(ratio), 1) AS daily_link
    FROM (
        SELECT *, CASE WHEN is_consecutive_day AND market_price > 0 AND prev_day_price > 0
                       THEN market_price::DOUBLE / prev_day_price::DOUBLE END AS ratio
        FROM movements
    )
    GROUP BY rarity_tier, price_date
)
