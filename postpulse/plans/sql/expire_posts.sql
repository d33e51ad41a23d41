-- Posts whose last write at or before now is less than 24 hours old.
SELECT id, written_at, written_at + INTERVAL 24 HOUR AS expires_at
FROM (SELECT id, max(written_at) AS written_at FROM post_history
      WHERE written_at <= TIMESTAMPTZ '2025-06-29 00:00:00+00' GROUP BY id)
WHERE TIMESTAMPTZ '2025-06-29 00:00:00+00' < written_at + INTERVAL 24 HOUR
