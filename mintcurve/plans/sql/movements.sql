-- The metrics with every dimension column, and the age bucket of cohort-eligible rows.
SELECT *,
       if(is_set_cohort_eligible,
          list_max([edge FOR edge IN [0, 30, 90, 180, 365] IF edge <= days_since_set_release]),
          NULL) AS bucket_start
FROM price_metrics
JOIN printing_dimension USING (card_printing_key, is_set_cohort_eligible)
