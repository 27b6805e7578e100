-- The landed sets, renamed and typed.
SELECT group_id AS set_id, group_name AS set_name, abbreviation AS set_abbreviation,
       is_supplemental,
       TRY_CAST(published_on AS TIMESTAMP)::DATE AS set_published_date,
       TRY_CAST(modified_on AS TIMESTAMP) AS source_modified_at
FROM card_sets
