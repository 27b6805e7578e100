WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS number, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT number, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT number,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY number ORDER BY place)
    QUALIFY place <= greatest(length - 3, 1)
), sizes AS MATERIALIZED (
    SELECT number, count(*) AS size FROM shingles GROUP BY number
), links AS MATERIALIZED (
    SELECT pair.number, pair.other
    FROM (SELECT a.number, b.number AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.number <> b.number
          GROUP BY ALL) pair
    JOIN sizes a ON a.number = pair.number
    JOIN sizes b ON b.number = pair.other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached(number, other) AS (
    SELECT number, number FROM worded
    UNION
    SELECT reached.number, links.other FROM reached JOIN links ON links.number = reached.other
)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       (SELECT min(found.doc_id) FROM reached JOIN worded found ON found.number = reached.other
        WHERE reached.number = worded.number) AS component_id,
       (SELECT count(*) FROM links WHERE links.number = worded.number) AS n_links
FROM worded LEFT JOIN sizes USING (number)
