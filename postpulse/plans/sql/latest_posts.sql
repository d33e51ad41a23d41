-- The last written version of each post.
SELECT id, title, text, url, author, score, num_comments, created_at, fetched_at, batch_id, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, fetched_at DESC, batch_id DESC) AS rn
      FROM post_history)
WHERE rn = 1
