-- The Normal price of a product and day against the mean over all of its printings.
SELECT set_id, rarity_tier, count(*) AS product_days, avg(has_reverse::INTEGER) AS reverse_share,
       median(normal) AS median_normal, median(blended) AS median_blended,
       median_blended / nullif(median_normal, 0) AS blend_ratio
FROM (
    SELECT set_id, rarity_tier, product_id, price_date,
           max(market_price::DOUBLE) FILTER (printing_type = 'Normal') AS normal,
           avg(market_price) AS blended,
           bool_or(printing_type = 'Reverse Holofoil') AS has_reverse
    FROM movements
    WHERE set_id IS NOT NULL
    GROUP BY ALL
)
WHERE normal IS NOT NULL
GROUP BY set_id, rarity_tier
