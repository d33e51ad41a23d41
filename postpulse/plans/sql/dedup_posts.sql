-- Each post id once, from its earliest accepted fetch.
WITH j AS (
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
a AS (SELECT fetch_id, v_id AS id, v_title AS title, v_text AS text, v_url AS url, v_by AS author, v_score AS score,
             v_desc AS num_comments, to_timestamp(v_time) AS created_at, fetched_at
      FROM c WHERE reason IS NULL),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS rn FROM a) WHERE rn = 1)
SELECT * FROM d
