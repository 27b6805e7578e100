-- The fact rows of sets whose override has no date, and those of them lost as presale.
SELECT s.set_id, s.set_name, s.set_published_date,
       count(price_date) AS fact_rows,
       count(*) FILTER (is_presale) AS presale_rows,
       count(*) FILTER (is_presale AND has_market_price AND is_analysis_eligible)
           AS recoverable_rows,
       count(DISTINCT card_printing_key)
           FILTER (is_presale AND has_market_price AND is_analysis_eligible)
           AS recoverable_printings
FROM stage_sets s
LEFT JOIN observations USING (set_id)
WHERE s.set_id IN (SELECT set_id FROM release_overrides WHERE set_release_date IS NULL)
GROUP BY ALL
