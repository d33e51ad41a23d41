-- Per true batch: size, confidence mean and minimum, mean score.
WITH d AS (
  SELECT DISTINCT h.* FROM post_history h
  JOIN (SELECT batch_id, min(written_at) AS w FROM post_history GROUP BY batch_id) f
    ON h.batch_id = f.batch_id AND h.written_at = f.w),
h AS (SELECT *, CASE WHEN text IS NOT NULL AND text <> '' THEN text ELSE title END AS input_text FROM d),
t AS (SELECT DISTINCT input_text FROM h),
tok AS (SELECT input_text, unnest(list_slice(regexp_extract_all(lower(input_text), '[a-z]+'), 1, 510)) AS term FROM t),
z AS (SELECT tok.input_text, sum(l.weight) / 2.0 AS z FROM tok JOIN lexicon l USING (term) GROUP BY tok.input_text),
s AS (SELECT t.input_text, coalesce(z.z, 0.0) AS z,
             t.input_text IS NULL OR NOT regexp_matches(t.input_text, '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS blank
      FROM t LEFT JOIN z USING (input_text)),
e AS (SELECT h.*,
             CASE WHEN s.blank THEN 'NEUTRAL' WHEN s.z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
             CASE WHEN s.blank THEN 0.0 ELSE round(1.0 / (1.0 + exp(-abs(s.z))), 4) END AS sentiment_score
      FROM h JOIN s ON h.input_text IS NOT DISTINCT FROM s.input_text)
SELECT batch_id, count(*) AS batch_size, avg(sentiment_score) AS avg_confidence,
       min(sentiment_score) AS min_confidence, avg(score) AS avg_post_score
FROM e GROUP BY batch_id
