-- Every rarity of the dimension or of the lookup.
SELECT coalesce(d.rarity, t.rarity) AS rarity,
       CASE WHEN t.rarity IS NULL THEN 'unmapped' WHEN d.rarity IS NULL THEN 'unused'
            ELSE 'mapped' END AS status,
       t.rarity_tier, t.card_count::BIGINT AS listed_count,
       count(d.rarity) AS printing_count, count(d.rarity) - t.card_count AS drift
FROM (SELECT rarity FROM printing_dimension WHERE rarity IS NOT NULL) d
FULL JOIN rarity_tiers t ON t.rarity = d.rarity
GROUP BY d.rarity, t.rarity, t.rarity_tier, t.card_count
