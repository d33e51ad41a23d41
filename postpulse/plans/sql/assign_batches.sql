-- Fixed 5-second windows of arrival, at most 100 valid posts per batch.
WITH m AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS s FROM post_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS j FROM m),
f AS (
  SELECT *,
    list_bool_and([json_type(j, '$.' || k) IS NOT NULL FOR k IN ['id','title','author','score','num_comments','created_at','fetched_at']]) AS has_all
  FROM j),
t AS (
  SELECT *,
    CASE json_type(j, '$.id') WHEN 'BIGINT' THEN TRY_CAST(j->>'$.id' AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(j->>'$.id' AS BIGINT)
         WHEN 'DOUBLE' THEN CASE WHEN TRY_CAST(j->>'$.id' AS DOUBLE) = floor(TRY_CAST(j->>'$.id' AS DOUBLE)) THEN TRY_CAST(TRY_CAST(j->>'$.id' AS DOUBLE) AS BIGINT) END
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(j->>'$.id', '[+-]?[0-9]+') THEN TRY_CAST(j->>'$.id' AS BIGINT) END END AS v_id,
    CASE json_type(j, '$.score') WHEN 'BIGINT' THEN TRY_CAST(j->>'$.score' AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(j->>'$.score' AS BIGINT)
         WHEN 'DOUBLE' THEN CASE WHEN TRY_CAST(j->>'$.score' AS DOUBLE) = floor(TRY_CAST(j->>'$.score' AS DOUBLE)) THEN TRY_CAST(TRY_CAST(j->>'$.score' AS DOUBLE) AS BIGINT) END
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(j->>'$.score', '[+-]?[0-9]+') THEN TRY_CAST(j->>'$.score' AS BIGINT) END END AS v_score,
    CASE json_type(j, '$.num_comments') WHEN 'BIGINT' THEN TRY_CAST(j->>'$.num_comments' AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(j->>'$.num_comments' AS BIGINT)
         WHEN 'DOUBLE' THEN CASE WHEN TRY_CAST(j->>'$.num_comments' AS DOUBLE) = floor(TRY_CAST(j->>'$.num_comments' AS DOUBLE)) THEN TRY_CAST(TRY_CAST(j->>'$.num_comments' AS DOUBLE) AS BIGINT) END
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(j->>'$.num_comments', '[+-]?[0-9]+') THEN TRY_CAST(j->>'$.num_comments' AS BIGINT) END END AS v_num_comments,
    CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS v_title,
    CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN j->>'$.author' END AS v_author,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS v_text,
    CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS v_url,
    coalesce(json_type(j, '$.text'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(j, '$.url'), 'NULL') IN ('VARCHAR', 'NULL') AS opt_ok,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_full_match(j->>'$.created_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(regexp_replace(j->>'$.created_at', '[Zz]$', '+00:00') AS TIMESTAMPTZ) END AS v_created_at,
    CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' AND regexp_full_match(j->>'$.fetched_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(regexp_replace(j->>'$.fetched_at', '[Zz]$', '+00:00') AS TIMESTAMPTZ) END AS v_fetched_at
  FROM f),
c AS (
  SELECT *, CASE WHEN j IS NULL THEN 'invalid_json' WHEN NOT has_all THEN 'missing_field'
                 WHEN v_id IS NULL OR v_score IS NULL OR v_num_comments IS NULL OR v_title IS NULL OR v_author IS NULL
                      OR v_created_at IS NULL OR v_fetched_at IS NULL OR NOT opt_ok THEN 'bad_type' END AS error
  FROM t),
w AS (SELECT "partition", "offset", "timestamp", to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5) AS window_start
      FROM c WHERE error IS NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY "timestamp", "partition", "offset") - 1 AS pos FROM w)
SELECT "partition", "offset", CAST(epoch(window_start) / 5 AS BIGINT) * 1000 + pos // 100 AS batch_id, window_start
FROM p
