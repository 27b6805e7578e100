-- The sets that today's feed lists.
SELECT (item ->> 'groupId')::BIGINT AS group_id FROM feed_items WHERE endpoint = 'groups'
