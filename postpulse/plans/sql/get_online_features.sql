-- Stored features of each requested post at now, nulls when absent.
WITH f AS (SELECT id AS post_id, created_at, fetched_at, written_at, score, num_comments, author,
                  CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type
           FROM post_history
           WHERE created_at <= TIMESTAMPTZ '2025-06-29 00:00:00+00'
             AND created_at >= TIMESTAMPTZ '2025-06-29 00:00:00+00' - INTERVAL 7 DAY),
m AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC, fetched_at DESC, written_at DESC) AS rn FROM f),
s AS (SELECT * FROM m WHERE rn = 1)
SELECT r.post_id, s.score, s.num_comments, s.author, s.post_type
FROM (SELECT DISTINCT post_id FROM feature_requests) r LEFT JOIN s USING (post_id)
