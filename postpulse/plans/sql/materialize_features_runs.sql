-- Store after daily runs: a row counts when it was written by the end of the run
-- whose interval holds its creation time; the store keeps the newest such row.
WITH f AS (SELECT id AS post_id, created_at, fetched_at, written_at, score, num_comments, author,
                  CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type,
                  CASE WHEN created_at <= TIMESTAMPTZ '2025-06-02 00:00:00+00' THEN TIMESTAMPTZ '2025-06-02 00:00:00+00'
                       WHEN created_at = date_trunc('day', created_at) THEN created_at
                       ELSE date_trunc('day', created_at) + INTERVAL 1 DAY END AS run_end
           FROM post_history
           WHERE created_at >= TIMESTAMPTZ '2025-06-02 00:00:00+00' - INTERVAL 7 DAY
             AND created_at <= TIMESTAMPTZ '2025-06-29 00:00:00+00'),
e AS (SELECT * FROM f WHERE written_at <= run_end),
m AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC, fetched_at DESC, written_at DESC) AS rn FROM e)
SELECT post_id, score, num_comments, author, post_type, created_at, fetched_at FROM m WHERE rn = 1
