-- What the path and the body of each document say.
WITH parsed AS (
    SELECT doc_path, split(doc_path, '/') AS parts, parts[1] = 'archive' AS is_archived,
           regexp_full_match(
               doc_path,
               '(live/\d{1,18}/(groups|\d{1,18}/(products|prices))'
               || '|archive/\d{4}-\d\d-\d\d/\d{1,18}/\d{1,18}/prices)/\d{1,18}\.json'
           ) AND (NOT is_archived OR TRY_CAST(parts[2] AS DATE) IS NOT NULL) AS is_located,
           TRY_CAST(body AS JSON) AS envelope
    FROM feed_documents
)
SELECT doc_path,
       if(is_located, parts[-2], NULL) AS endpoint,
       if(is_located AND is_archived, TRY_CAST(parts[2] AS DATE), NULL) AS archive_date,
       if(is_located, TRY_CAST(parts[if(is_archived, 3, 2)] AS BIGINT), NULL) AS category_id,
       if(endpoint != 'groups', TRY_CAST(parts[-3] AS BIGINT), NULL) AS group_id,
       CASE WHEN NOT is_located THEN 'bad_path'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN (envelope -> 'success')::VARCHAR = 'false' THEN 'failed'
            WHEN json_array_length(envelope, 'results') > 0 THEN 'ok'
            ELSE 'empty' END AS status,
       if(status IN ('bad_path', 'unreadable'), NULL,
          ifnull(json_array_length(envelope, 'results'), 0))::BIGINT AS item_count
FROM parsed
