-- First 50 unseen ids of each poll.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM feed_polls),
f AS (SELECT poll_id, polled_at, CAST(i - 1 AS INTEGER) AS rank, story_ids[i] AS id
      FROM p, LATERAL (SELECT unnest(range(1, len(story_ids) + 1)) AS i)),
e AS (SELECT poll_id, polled_at, id, min(rank) AS rank FROM f GROUP BY ALL),
k AS (SELECT key, min("timestamp") AS first_sent FROM post_messages WHERE key IS NOT NULL GROUP BY key),
u AS (SELECT e.poll_id, e.rank, e.id FROM e LEFT JOIN k ON k.key = encode(CAST(e.id AS VARCHAR))
      WHERE k.first_sent IS NULL OR k.first_sent >= e.polled_at)
SELECT poll_id, rank, id, new_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY poll_id ORDER BY rank) - 1 AS INTEGER) AS new_rank FROM u)
WHERE new_rank < 50
