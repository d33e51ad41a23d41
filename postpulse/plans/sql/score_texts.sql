-- Lexicon scores of the distinct input texts; blank text is NEUTRAL 0.0.
WITH t AS (
  SELECT DISTINCT CASE WHEN text IS NOT NULL AND text <> '' THEN text ELSE title END AS input_text
  FROM post_history),
tok AS (
  SELECT input_text, unnest(list_slice(regexp_extract_all(lower(input_text), '[a-z]+'), 1, 510)) AS term
  FROM t),
z AS (SELECT tok.input_text, sum(l.weight) / 2.0 AS z FROM tok JOIN lexicon l USING (term) GROUP BY tok.input_text),
s AS (
  SELECT t.input_text, coalesce(z.z, 0.0) AS z,
         NOT regexp_matches(t.input_text, '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS blank
  FROM t LEFT JOIN z USING (input_text) WHERE t.input_text IS NOT NULL)
SELECT input_text,
       CASE WHEN blank THEN 'NEUTRAL' WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
       CASE WHEN blank THEN 0.0 ELSE round(1.0 / (1.0 + exp(-abs(z))), 4) END AS sentiment_score
FROM s
