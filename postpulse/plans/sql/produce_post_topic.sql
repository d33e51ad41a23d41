-- The producer loop: polls in order, a seen set, at most 50 attempts per poll.
WITH RECURSIVE j AS (
  SELECT *, CASE WHEN status_code = 200 AND payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
  FROM item_fetches),
t AS (
  SELECT *, json_type(j) AS jt,
    json_type(j, '$.id') AS t_id, json_type(j, '$.time') AS t_time,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS v_id,
    CASE WHEN json_type(j, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.time' AS BIGINT) END AS v_time,
    CASE WHEN json_type(j, '$.title') IS NULL THEN '' WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS v_title,
    CASE WHEN json_type(j, '$.by') IS NULL THEN '' WHEN json_type(j, '$.by') = 'VARCHAR' THEN j->>'$.by' END AS v_by,
    CASE WHEN json_type(j, '$.score') IS NULL THEN 0 WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.score' AS BIGINT) END AS v_score,
    CASE WHEN json_type(j, '$.descendants') IS NULL THEN 0 WHEN json_type(j, '$.descendants') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.descendants' AS BIGINT) END AS v_desc,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS v_text,
    CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS v_url,
    coalesce(json_type(j, '$.text'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(j, '$.url'), 'NULL') IN ('VARCHAR', 'NULL') AS opt_ok
  FROM j),
c AS (
  SELECT *, CASE WHEN status_code <> 200 OR payload IS NULL THEN 'fetch_failed'
                 WHEN jt = 'NULL' THEN 'not_found'
                 WHEN j IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
                 WHEN t_id IS NULL THEN 'missing_id'
                 WHEN t_time IS NULL THEN 'missing_time'
                 WHEN v_id IS NULL OR v_time IS NULL OR v_title IS NULL OR v_by IS NULL OR v_score IS NULL
                      OR v_desc IS NULL OR NOT opt_ok THEN 'bad_field' END AS reason
  FROM t),
p AS (SELECT *, row_number() OVER (ORDER BY polled_at, poll_id) AS seq FROM (SELECT DISTINCT ON (poll_id) * FROM feed_polls)),
f AS (SELECT p.poll_id, p.polled_at, p.seq, CAST(i - 1 AS INTEGER) AS pos, story_ids[i] AS id
      FROM p, LATERAL (SELECT unnest(range(1, len(story_ids) + 1)) AS i)),
e AS (SELECT poll_id, polled_at, seq, id, min(pos) AS pos FROM f GROUP BY ALL),
a AS (SELECT e.*, c.fetch_id, c.fetch_id IS NOT NULL AND c.reason IS NULL AS ok,
             row_number() OVER (PARTITION BY e.poll_id, e.id ORDER BY c.fetched_at DESC, c.fetch_id DESC) AS rn
      FROM e LEFT JOIN c ON c.item_id = e.id AND c.fetched_at <= e.polled_at),
pl0 AS (SELECT seq, poll_id, list(id ORDER BY pos) AS ids,
               list(id ORDER BY pos) FILTER (WHERE ok) AS ok_ids
        FROM a WHERE rn = 1 GROUP BY seq, poll_id),
pl AS (SELECT p.seq, p.poll_id, coalesce(pl0.ids, CAST([] AS BIGINT[])) AS ids, pl0.ok_ids
       FROM p LEFT JOIN pl0 USING (seq)),
r AS (
  SELECT 0 AS seq, CAST(NULL AS BIGINT) AS poll_id, CAST([] AS BIGINT[]) AS seen, CAST([] AS BIGINT[]) AS cands, CAST([] AS BIGINT[]) AS sent
  UNION ALL
  SELECT pl.seq, pl.poll_id,
         list_concat(r.seen, list_filter(list_slice(list_filter(pl.ids, lambda x: NOT list_contains(r.seen, x)), 1, 50),
                                         lambda x: list_contains(coalesce(pl.ok_ids, []), x))),
         list_filter(pl.ids, lambda x: NOT list_contains(r.seen, x)),
         list_filter(list_slice(list_filter(pl.ids, lambda x: NOT list_contains(r.seen, x)), 1, 50),
                     lambda x: list_contains(coalesce(pl.ok_ids, []), x))
  FROM r JOIN pl ON pl.seq = r.seq + 1),
out AS (SELECT poll_id, CAST(list_position(cands, id) - 1 AS INTEGER) AS rank, id
        FROM (SELECT poll_id, cands, unnest(sent) AS id FROM r WHERE seq > 0)),
chosen AS (SELECT o.*, a.fetch_id FROM out o JOIN a ON a.poll_id = o.poll_id AND a.id = o.id AND a.rn = 1)
SELECT ch.poll_id, ch.rank, ch.id, encode(CAST(c.v_id AS VARCHAR)) AS key,
       encode(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(struct_pack(id := c.v_id, title := c.v_title, text := c.v_text, url := c.v_url,
              author := c.v_by, score := c.v_score, num_comments := c.v_desc,
              created_at := strftime(to_timestamp(c.v_time) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || 'Z',
              fetched_at := strftime(c.fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
                 || CASE WHEN microsecond(c.fetched_at) % 1000000 <> 0
                         THEN '.' || lpad(CAST(microsecond(c.fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z'))::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f')) AS value
FROM chosen ch JOIN c ON c.fetch_id = ch.fetch_id
