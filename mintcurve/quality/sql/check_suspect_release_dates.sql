-- Sets without an override that are dated within a week of the default day.
SELECT set_id, set_name, set_published_date,
       set_published_date - DATE '2025-03-12' AS days_from_today
FROM stage_sets
ANTI JOIN release_overrides USING (set_id)
WHERE days_from_today BETWEEN -7 AND 7
