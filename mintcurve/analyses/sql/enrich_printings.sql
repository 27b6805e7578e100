-- Each printing with the registry rows of its cleaned set code and collector number.
WITH written AS (
    SELECT card_printing_key, set_abbreviation AS code, card_number AS number
    FROM printing_dimension
    UNION ALL BY NAME
    SELECT registry_id, set_code AS code, collector_number AS number FROM card_registry
), cleaned AS (
    SELECT card_printing_key, registry_id,
           nullif(translate(COLUMNS(['code', 'number']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '')
    FROM (
        SELECT * REPLACE (trim(code, ' ') AS code,
                          ltrim(trim(split_part(number, '/', 1), ' '), '0') AS number)
        FROM written
    )
), matches AS (
    SELECT card.card_printing_key, count(entry.registry_id) AS match_count,
           if(match_count = 1, max(entry.registry_id), NULL) AS registry_id
    FROM cleaned card LEFT JOIN cleaned entry USING (code, number)
    GROUP BY card.card_printing_key
)
SELECT card_printing_key, product_id, set_id, match_count,
       ['unmatched', 'matched', 'ambiguous'][least(match_count, 2) + 1] AS match_status,
       registry_id, artist, subtypes, legalities.standard AS standard_legality
FROM printing_dimension
JOIN matches USING (card_printing_key)
LEFT JOIN card_registry USING (registry_id)
