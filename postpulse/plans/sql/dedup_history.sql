-- Each batch's rows at its earliest write, exact duplicates once.
SELECT DISTINCT h.*
FROM post_history h
JOIN (SELECT batch_id, min(written_at) AS first_write FROM post_history GROUP BY batch_id) f
  ON h.batch_id = f.batch_id AND h.written_at = f.first_write
