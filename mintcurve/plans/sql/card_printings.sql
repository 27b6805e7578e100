-- Every catalogued printing that has a price row.
SELECT card_printing_key, product_id, printing_type, product_name, product_name_clean, card_number,
       rarity, card_type, evolution_stage, hp, is_sealed_product, product_url, image_url, set_id,
       set_name, set_abbreviation, set_release_date, is_set_cohort_eligible, is_supplemental
FROM (SELECT DISTINCT card_printing_key, product_id, printing_type FROM stage_prices)
JOIN product_catalog USING (product_id)
