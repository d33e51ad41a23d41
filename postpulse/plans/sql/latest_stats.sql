-- Stats of the newest batch at or before now.
WITH d AS (
  SELECT DISTINCT h.* FROM post_history h
  JOIN (SELECT batch_id, min(written_at) AS w FROM post_history GROUP BY batch_id) f
    ON h.batch_id = f.batch_id AND h.written_at = f.w),
b0 AS (SELECT batch_id, min(written_at) AS batch_time, count(*) AS n, sum(score) AS s FROM d GROUP BY batch_id),
b AS (SELECT * FROM b0 WHERE batch_time <= TIMESTAMPTZ '2025-06-29 00:00:00+00'
      ORDER BY batch_time DESC, batch_id DESC LIMIT 1),
c AS (SELECT *, (s * 100) // n AS q, s * 100 - ((s * 100) // n) * n AS r FROM b)
SELECT batch_id,
       strftime(batch_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS last_batch_time,
       n AS last_batch_size,
       (q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS avg_score,
       (SELECT count(DISTINCT h.id) FROM post_history h
         WHERE h.written_at <= c.batch_time AND h.written_at > c.batch_time - INTERVAL 24 HOUR) AS total_posts_cached
FROM c
