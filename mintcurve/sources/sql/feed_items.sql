-- One row per item of the readable documents of the card category.
SELECT endpoint, archive_date, group_id,
       unnest(json_extract(TRY_CAST(body AS JSON), '$.results[*]')) AS item
FROM validate_feed_documents JOIN feed_documents USING (doc_path)
WHERE category_id = 3 AND item_count > 0
