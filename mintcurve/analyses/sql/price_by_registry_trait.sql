-- Median prices of matched printings per trait value and tier.
SELECT trait, trait_value, rarity_tier, count(*) AS observation_count,
       count(DISTINCT card_printing_key) AS printing_count,
       median(market_price::DOUBLE) AS median_price
FROM (
    SELECT card_printing_key, 'artist' AS trait, artist AS trait_value FROM enrich_printings
    UNION
    SELECT card_printing_key, 'standard_legality', standard_legality FROM enrich_printings
    UNION
    SELECT card_printing_key, 'subtype', unnest(subtypes) FROM enrich_printings
)
JOIN movements USING (card_printing_key)
WHERE trait_value IS NOT NULL
GROUP BY ALL
