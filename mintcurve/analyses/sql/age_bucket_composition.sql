-- Each tier's age buckets by the release year of their sets.
SELECT rarity_tier, bucket_start, year(set_release_date)::INTEGER AS release_year,
       count(*) AS observation_count, count(DISTINCT card_printing_key) AS printing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY rarity_tier, bucket_start) AS bucket_share,
       median(market_price::DOUBLE) AS median_price
FROM movements
WHERE bucket_start IS NOT NULL
GROUP BY rarity_tier, bucket_start, release_year
