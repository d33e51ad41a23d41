-- True batch rows with the zero-padded UTC date of each batch's first write.
SELECT DISTINCT h.*, strftime(h.written_at AT TIME ZONE 'UTC', '%Y') AS year,
       strftime(h.written_at AT TIME ZONE 'UTC', '%m') AS month, strftime(h.written_at AT TIME ZONE 'UTC', '%d') AS day
FROM post_history h
JOIN (SELECT batch_id, min(written_at) AS w FROM post_history GROUP BY batch_id) f
  ON h.batch_id = f.batch_id AND h.written_at = f.w
