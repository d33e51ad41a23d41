-- Each GET /stats answered with the newest true batch written at or before it.
WITH d AS (
  SELECT DISTINCT h.* FROM post_history h
  JOIN (SELECT batch_id, min(written_at) AS w FROM post_history GROUP BY batch_id) f
    ON h.batch_id = f.batch_id AND h.written_at = f.w),
b AS (SELECT batch_id, min(written_at) AS batch_time, count(*) AS n, sum(score) AS s FROM d GROUP BY batch_id),
q AS (SELECT DISTINCT ON (request_id) request_id, ts FROM http_log WHERE method = 'GET' AND path = '/stats'),
m AS (SELECT q.request_id, b.*, row_number() OVER (PARTITION BY q.request_id ORDER BY b.batch_time DESC, b.batch_id DESC) AS rn
      FROM q JOIN b ON b.batch_time <= q.ts),
c AS (SELECT *, (s * 100) // n AS qq, s * 100 - ((s * 100) // n) * n AS rr FROM m WHERE rn = 1)
SELECT request_id, batch_id, n AS last_batch_size,
       strftime(batch_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS last_batch_time,
       (qq + CASE WHEN 2 * rr > n OR (2 * rr = n AND qq % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS avg_score,
       (SELECT count(DISTINCT h.id) FROM post_history h
         WHERE h.written_at <= c.batch_time AND h.written_at > c.batch_time - INTERVAL 24 HOUR) AS total_posts_cached
FROM c
