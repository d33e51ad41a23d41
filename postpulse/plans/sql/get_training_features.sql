-- Newest version created in the 7 days up to each entity timestamp.
WITH f AS (SELECT id AS post_id, created_at, fetched_at, written_at, score, num_comments, author,
                  CASE WHEN text IS NOT NULL AND text <> '' THEN 'self' ELSE 'link' END AS post_type
           FROM post_history),
m AS (SELECT e.request_id, f.*, row_number() OVER (PARTITION BY e.request_id
             ORDER BY f.created_at DESC, f.fetched_at DESC, f.written_at DESC) AS rn
      FROM feature_requests e JOIN f ON f.post_id = e.post_id
       AND f.created_at <= e.event_timestamp AND f.created_at >= e.event_timestamp - INTERVAL 7 DAY)
SELECT e.request_id, e.post_id, e.event_timestamp, m.score, m.num_comments, m.author, m.post_type
FROM feature_requests e LEFT JOIN m ON m.request_id = e.request_id AND m.rn = 1
