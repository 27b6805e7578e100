-- Sets dated by the default catalog pull, and the release span of the cohort-eligible ones.
SELECT count(*) AS set_count,
       count(*) FILTER (is_pull_dated) AS pull_dated_count,
       count(*) FILTER (is_pull_dated AND is_unreviewed) AS unreviewed_count,
       count(*) FILTER (is_eligible) AS eligible_count,
       min(released) FILTER (is_eligible) AS first_eligible_release,
       max(released) FILTER (is_eligible) AS last_eligible_release
FROM (
    SELECT set_published_date = DATE '2025-03-06' AS is_pull_dated,
           o.set_id IS NULL AS is_unreviewed,
           is_cohort_eligible IS NOT false AS is_eligible,
           ifnull(set_release_date, set_published_date) AS released
    FROM stage_sets s LEFT JOIN release_overrides o ON o.set_id = s.set_id
)
