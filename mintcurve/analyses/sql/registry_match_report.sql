-- Each set's products by match status, against a threshold of one tenth.
SELECT set_id, count(*) AS product_count,
       count(*) FILTER (match_status = 'matched') AS matched_count,
       count(*) FILTER (match_status = 'ambiguous') AS ambiguous_count,
       count(*) FILTER (match_status = 'unmatched') AS unmatched_count,
       (ambiguous_count + unmatched_count) / product_count AS failure_rate,
       if(10 * (ambiguous_count + unmatched_count) > product_count, 'error', 'pass') AS status
FROM (SELECT DISTINCT set_id, product_id, match_status FROM enrich_printings)
GROUP BY set_id
