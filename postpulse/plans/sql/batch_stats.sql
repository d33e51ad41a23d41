-- Per batch: first write time, size, half-even mean score and live cached posts.
WITH d AS (
  SELECT DISTINCT h.* FROM post_history h
  JOIN (SELECT batch_id, min(written_at) AS w FROM post_history GROUP BY batch_id) f
    ON h.batch_id = f.batch_id AND h.written_at = f.w),
b AS (SELECT batch_id, min(written_at) AS batch_time, count(*) AS last_batch_size,
             sum(score) AS s FROM d GROUP BY batch_id)
SELECT b.batch_id, b.batch_time, b.last_batch_size,
       (q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS avg_score,
       (SELECT count(DISTINCT h.id) FROM post_history h
         WHERE h.written_at <= b.batch_time AND h.written_at > b.batch_time - INTERVAL 24 HOUR) AS total_posts_cached
FROM (SELECT *, last_batch_size AS n, (s * 100) // last_batch_size AS q,
             s * 100 - ((s * 100) // last_batch_size) * last_batch_size AS r FROM b) b
