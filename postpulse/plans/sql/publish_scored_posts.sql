-- Scored consumer rows as processed-topic messages keyed by post id.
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
v AS (SELECT "partition", "offset", "timestamp", v_id AS id, v_title AS title, v_text AS text, v_url AS url,
             v_author AS author, v_score AS score, v_num_comments AS num_comments,
             v_created_at AS created_at, v_fetched_at AS fetched_at,
             CASE WHEN v_text IS NOT NULL AND v_text <> '' THEN v_text ELSE v_title END AS input_text
      FROM c WHERE error IS NULL),
tx AS (SELECT DISTINCT input_text FROM v),
tok AS (SELECT input_text, unnest(list_slice(regexp_extract_all(lower(input_text), '[a-z]+'), 1, 510)) AS term FROM tx),
zz AS (SELECT tok.input_text, sum(l.weight) / 2.0 AS z FROM tok JOIN lexicon l USING (term) GROUP BY tok.input_text),
sc AS (SELECT tx.input_text, coalesce(zz.z, 0.0) AS z,
              tx.input_text IS NULL OR NOT regexp_matches(tx.input_text, '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS blank
       FROM tx LEFT JOIN zz USING (input_text)),
w AS (SELECT v.*, to_timestamp(floor(epoch_us(v."timestamp") / 5000000) * 5) AS window_start,
             CASE WHEN v.text IS NOT NULL AND v.text <> '' THEN 'self' ELSE 'link' END AS post_type,
             CASE WHEN sc.blank THEN 'NEUTRAL' WHEN sc.z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
             CASE WHEN sc.blank THEN 0.0 ELSE round(1.0 / (1.0 + exp(-abs(sc.z))), 4) END AS sentiment_score
      FROM v JOIN sc ON v.input_text IS NOT DISTINCT FROM sc.input_text),
e AS (SELECT *, CAST(epoch(window_start) / 5 AS BIGINT) * 1000
                + (row_number() OVER (PARTITION BY window_start ORDER BY "timestamp", "partition", "offset") - 1) // 100 AS batch_id
      FROM w)
SELECT encode(CAST(id AS VARCHAR)) AS key,
       encode(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(struct_pack(id := id, title := title, text := text, url := url, author := author, score := score,
              num_comments := num_comments, created_at := strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(created_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z', fetched_at := strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(fetched_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z',
              post_type := post_type, sentiment_label := sentiment_label, sentiment_score := sentiment_score))::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f')) AS value
FROM e
