-- One row per listed id of each distinct poll, with its 0-based rank.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM feed_polls)
SELECT poll_id, polled_at, CAST(i - 1 AS INTEGER) AS rank, story_ids[i] AS id
FROM p, LATERAL (SELECT unnest(range(1, len(story_ids) + 1)) AS i)
