-- Counts, mean and median of the fact by each descriptive attribute.
SELECT attribute, attribute_value, count(*) AS row_count,
       count(DISTINCT card_printing_key) AS printing_count,
       avg(market_price) AS mean_price, median(market_price::DOUBLE) AS median_price
FROM (
    SELECT card_printing_key, market_price,
           COLUMNS(['rarity', 'rarity_tier', 'printing_type', 'set_name', 'set_id',
                    'set_release_date', 'card_type', 'evolution_stage', 'hp',
                    'is_supplemental'])::VARCHAR
    FROM observations
) UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute IN (COLUMNS(* EXCLUDE (card_printing_key, market_price)))
)
GROUP BY ALL
