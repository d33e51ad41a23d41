-- The text each history row is scored on: body unless null or '', else title.
SELECT id, batch_id, fetched_at,
       CASE WHEN text IS NOT NULL AND text <> '' THEN text ELSE title END AS input_text
FROM post_history
