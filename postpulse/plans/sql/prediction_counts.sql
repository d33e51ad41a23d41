-- Answered predictions per model and label.
WITH s AS (
  SELECT request_id, 0 AS position, text, received_at, false AS guard FROM predict_calls
  WHERE route = '/predict' AND text IS NOT NULL
  UNION ALL
  SELECT request_id, CAST(p.i - 1 AS INTEGER), texts[p.i], received_at, true FROM predict_calls,
         LATERAL (SELECT unnest(range(1, len(texts) + 1)) AS i) p
  WHERE route = '/batch_predict' AND texts IS NOT NULL AND len(texts) <= 100
    AND NOT list_bool_or(list_transform(texts, lambda x: x IS NULL))),
tok AS (SELECT DISTINCT text FROM s),
tk AS (SELECT text, unnest(list_slice(regexp_extract_all(lower(text), '[a-z]+'), 1, 510)) AS term FROM tok),
z AS (SELECT tk.text, sum(l.weight) / 2.0 AS z FROM tk JOIN lexicon l USING (term) GROUP BY tk.text),
sc AS (SELECT s.*, coalesce(z.z, 0.0) AS z,
              s.guard AND NOT regexp_matches(s.text, '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS blank
       FROM s LEFT JOIN z USING (text)),
answers AS (
  SELECT request_id, position, text,
         CASE WHEN blank THEN 'NEUTRAL' WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
         CASE WHEN blank THEN 0.0 ELSE round(1.0 / (1.0 + exp(-abs(z))), 4) END AS sentiment_score,
         received_at AS timestamp, CAST(NULL AS VARCHAR) AS error
  FROM sc
  UNION ALL
  SELECT request_id, 0, NULL, NULL, NULL, received_at,
         CASE WHEN route = '/predict' THEN 'invalid_body'
              WHEN texts IS NULL OR list_bool_or(list_transform(texts, lambda x: x IS NULL)) THEN 'invalid_body'
              ELSE 'batch_too_large' END
  FROM predict_calls
  WHERE (route = '/predict' AND text IS NULL)
     OR (route = '/batch_predict' AND (texts IS NULL OR len(texts) > 100 OR list_bool_or(list_transform(texts, lambda x: x IS NULL)))))
SELECT 'lexicon' AS model_name, sentiment_label, count(*) AS predictions FROM answers WHERE error IS NULL GROUP BY ALL
