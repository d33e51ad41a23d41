-- History rows as feature rows.
SELECT id AS post_id, created_at, fetched_at, written_at, title, score, num_comments,
       CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type, author
FROM post_history
