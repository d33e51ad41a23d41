-- Newest version per post among those created in the 7 days up to now.
WITH f AS (SELECT id AS post_id, created_at, fetched_at, written_at, score, num_comments, author,
                  CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type
           FROM post_history
           WHERE created_at <= TIMESTAMPTZ '2025-06-29 00:00:00+00'
             AND created_at >= TIMESTAMPTZ '2025-06-29 00:00:00+00' - INTERVAL 7 DAY),
m AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC, fetched_at DESC, written_at DESC) AS rn FROM f)
SELECT post_id, score, num_comments, author, post_type, created_at, fetched_at FROM m WHERE rn = 1
