-- Per day, the ten posts whose closing score grew most since their last earlier day.
WITH v AS (
  SELECT DISTINCT h.* FROM post_history h
  JOIN (SELECT batch_id, min(written_at) AS first_write FROM post_history GROUP BY batch_id) f
    ON h.batch_id = f.batch_id AND h.written_at = f.first_write),
c AS (
  SELECT id, CAST(fetched_at AS DATE) AS day, score, title, text FROM v
  QUALIFY row_number() OVER (PARTITION BY id, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, score DESC,
                             title DESC NULLS LAST, text DESC NULLS LAST) = 1),
g AS (SELECT *, score - coalesce(lag(score) OVER (PARTITION BY id ORDER BY day), 0) AS gain FROM c),
p AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, id) AS place,
         CASE WHEN text IS NOT NULL AND text <> '' THEN text ELSE title END AS input_text
  FROM g QUALIFY place <= 10),
tok AS (
  SELECT day, place, unnest(list_slice(regexp_extract_all(lower(input_text), '[a-z]+'), 1, 510)) AS term FROM p),
z AS (SELECT day, place, sum(l.weight) AS z FROM tok JOIN lexicon l USING (term) GROUP BY day, place)
SELECT p.day, CAST(p.place AS INTEGER) AS place, p.id, p.gain, p.score, p.title,
       CASE WHEN p.input_text IS NULL OR NOT regexp_matches(p.input_text, '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
            THEN 'NEUTRAL' WHEN coalesce(z.z, 0) >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label
FROM p LEFT JOIN z USING (day, place)
