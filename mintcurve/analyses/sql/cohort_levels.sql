-- The printings with a level, in cents, in all four first-year buckets and a positive first one.
SELECT card_printing_key, rarity_tier, bucket_start,
       median((market_price * 100)::BIGINT) AS level,
       first(level) OVER (PARTITION BY card_printing_key ORDER BY bucket_start) AS release_level
FROM movements
WHERE bucket_start < 365
GROUP BY card_printing_key, rarity_tier, bucket_start
QUALIFY count(*) OVER (PARTITION BY card_printing_key) = 4 AND release_level > 0
