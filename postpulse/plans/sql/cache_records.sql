-- Serving records of the true batch rows.
WITH d AS (
  SELECT DISTINCT h.* FROM post_history h
  JOIN (SELECT batch_id, min(written_at) AS w FROM post_history GROUP BY batch_id) f
    ON h.batch_id = f.batch_id AND h.written_at = f.w)
SELECT id, coalesce(title, '') AS title, author, CAST(score AS VARCHAR) AS score,
       CAST(num_comments AS VARCHAR) AS num_comments,
       CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(created_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS created_at,
       written_at
FROM d
