-- Each printing's presale level against that of its first 30 days, per tier.
SELECT rarity_tier, count(*) AS printing_count, median(presale / released) AS median_ratio,
       count(*) FILTER (presale > released) AS dearer_in_presale
FROM (
    SELECT card_printing_key, rarity_tier,
           median((market_price * 100)::BIGINT) FILTER (is_presale) AS presale,
           median((market_price * 100)::BIGINT) FILTER (days_since_set_release BETWEEN 0 AND 29)
               AS released
    FROM observations
    WHERE is_set_cohort_eligible AND is_analysis_eligible
    GROUP BY ALL
)
WHERE presale IS NOT NULL AND released > 0
GROUP BY ALL
