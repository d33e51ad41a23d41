-- Each GET /posts/{id} answered from the newest write at or before the request, live for 24 hours.
WITH q AS (
  SELECT DISTINCT ON (request_id) request_id, ts, TRY_CAST(substr(path, 8) AS BIGINT) AS post_id
  FROM http_log WHERE method = 'GET' AND regexp_full_match(path, '/posts/[0-9]+')),
m AS (
  SELECT q.request_id, h.*,
         row_number() OVER (PARTITION BY q.request_id ORDER BY h.written_at DESC, h.fetched_at DESC) AS rn
  FROM q JOIN post_history h ON h.id = q.post_id AND h.written_at <= q.ts),
best AS (SELECT * FROM m WHERE rn = 1)
SELECT q.request_id, q.post_id,
       coalesce(q.ts < b.written_at + INTERVAL 24 HOUR, false) AS found,
       CASE WHEN q.ts < b.written_at + INTERVAL 24 HOUR THEN b.title END AS title,
       CASE WHEN q.ts < b.written_at + INTERVAL 24 HOUR THEN b.author END AS author,
       CASE WHEN q.ts < b.written_at + INTERVAL 24 HOUR THEN b.score END AS score,
       CASE WHEN q.ts < b.written_at + INTERVAL 24 HOUR THEN b.num_comments END AS num_comments,
       CASE WHEN q.ts < b.written_at + INTERVAL 24 HOUR THEN
            CASE WHEN b.text IS NOT NULL AND b.text <> '' THEN 'self' ELSE 'link' END END AS post_type,
       CASE WHEN q.ts < b.written_at + INTERVAL 24 HOUR THEN
            strftime(b.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
            || CASE WHEN microsecond(b.created_at) % 1000000 <> 0
                    THEN '.' || lpad(CAST(microsecond(b.created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            || '+00:00' END AS created_at
FROM q LEFT JOIN best b ON b.request_id = q.request_id
