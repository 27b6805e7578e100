-- Each tier's median with and without listing midpoints in place of missing market prices.
SELECT rarity_tier, count(market) AS priced_rows,
       count(mid) FILTER (market IS NULL) AS fallback_rows,
       median(market) AS median_market,
       median(mid) FILTER (market IS NULL) AS median_fallback,
       median(coalesce(market, mid)) AS median_filled,
       median(mid / nullif(market, 0)) FILTER (market > 0) AS median_mid_to_market
FROM (
    SELECT rarity_tier, market_price::DOUBLE AS market, mid_price::DOUBLE AS mid
    FROM observations
    WHERE NOT is_presale
)
GROUP BY ALL
