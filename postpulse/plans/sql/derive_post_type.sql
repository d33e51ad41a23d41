-- 'self' for rows with a body (any non-empty text), else 'link'.
SELECT id, batch_id, fetched_at,
       CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type
FROM post_history
