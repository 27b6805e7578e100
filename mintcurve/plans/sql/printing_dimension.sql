-- The single-card printings with their rarity tier.
SELECT card_printing_key, product_id, printing_type, product_name, product_name_clean, card_number,
       rarity, ifnull(rarity_tier, 'unmapped') AS rarity_tier,
       is_analysis_eligible IS true AS is_analysis_eligible,
       card_type, evolution_stage, hp, set_id, set_name, set_abbreviation, set_release_date,
       is_set_cohort_eligible, is_supplemental, product_url, image_url
FROM card_printings
LEFT JOIN rarity_tiers USING (rarity)
WHERE NOT is_sealed_product
