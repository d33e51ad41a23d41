-- Requests, rate and nearest-rank p95 latency per 5-minute bucket and path.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_log WHERE path <> '/metrics'),
b AS (SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_start FROM r),
k AS (SELECT *, count(*) OVER (PARTITION BY bucket_start, path) AS n,
             row_number() OVER (PARTITION BY bucket_start, path ORDER BY duration_s) AS rn FROM b)
SELECT bucket_start, path, n AS requests, n / 300.0 AS rate_per_s, duration_s AS p95_latency
FROM k WHERE rn = (95 * n + 99) // 100
