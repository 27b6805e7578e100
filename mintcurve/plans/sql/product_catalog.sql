-- Each product once, with its set and corrected release date.
SELECT DISTINCT p.* EXCLUDE (source_modified_at, card_text),
       s.set_id, s.set_name, s.set_abbreviation, s.is_supplemental,
       coalesce(o.set_release_date, s.set_published_date) AS set_release_date,
       o.is_cohort_eligible IS NOT false AS is_set_cohort_eligible
FROM stage_products p
LEFT JOIN stage_sets s ON s.set_id = p.group_id
LEFT JOIN release_overrides o ON o.set_id = s.set_id
