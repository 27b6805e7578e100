-- All pairs of an unmatched product and a registry card of its set, best three by edit distance.
-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH names AS (
    SELECT product_id, registry_id, name,
           translate(trim(COLUMNS(['code', 'text']), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz')
    FROM (
        SELECT DISTINCT product_id, set_abbreviation AS code, product_name AS name, name AS text
        FROM printing_dimension JOIN enrich_printings USING (card_printing_key, product_id)
        WHERE match_status = 'unmatched'
        UNION ALL BY NAME
        SELECT registry_id, set_code AS code, card_name AS name, name AS text FROM card_registry
    )
), pairs AS (
    SELECT p.product_id, c.registry_id, p.name AS product_name, c.name AS card_name,
           array_to_string(list_sort(list_distinct(split(p.text || c.text, ''))), '') AS letters,
           array_to_string([chr(byte::INTEGER) FOR byte IN range(1, 128)], '') AS bytes,
           levenshtein(translate(p.text, letters, bytes), translate(c.text, letters, bytes))
               AS edit_distance
    FROM names p JOIN names c USING (code)
    WHERE code != '' AND p.product_id IS NOT NULL AND c.registry_id IS NOT NULL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY edit_distance, registry_id)::INTEGER
           AS place,
       registry_id, edit_distance::INTEGER AS edit_distance, product_name, card_name
FROM pairs
WHERE edit_distance <= 2
QUALIFY place <= 3
