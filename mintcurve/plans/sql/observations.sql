-- The fact with every dimension column.
SELECT *
FROM daily_price_fact
JOIN printing_dimension USING (card_printing_key, is_set_cohort_eligible)
