-- Sealed products, with the signs of a single card that they show.
SELECT * EXCLUDE (observation_count), has_card_traits OR has_variant_printing AS is_suspect,
       observation_count
FROM (
    SELECT product_id, product_name,
           card_type IS NOT NULL OR evolution_stage IS NOT NULL OR hp IS NOT NULL
               AS has_card_traits,
           count(*) FILTER (printing_type != 'Normal') > 0 AS has_variant_printing,
           count(DISTINCT price_date || printing_type) AS observation_count
    FROM stage_products LEFT JOIN stage_prices USING (product_id)
    WHERE is_sealed_product
    GROUP BY ALL
)
