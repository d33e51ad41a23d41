-- Cumulative latency buckets per path and method.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_log WHERE path <> '/metrics'),
b AS (SELECT * FROM (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.075', 0.075),
        ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1.0', 1.0), ('2.5', 2.5), ('5.0', 5.0),
        ('7.5', 7.5), ('10.0', 10.0), ('+Inf', 'inf'::DOUBLE)) v(le, bound)),
g AS (SELECT path, method, sum(duration_s) AS duration_sum, count(*) AS request_count FROM r GROUP BY ALL)
SELECT g.path, g.method, b.le,
       (SELECT count(*) FROM r WHERE r.path = g.path AND r.method = g.method AND r.duration_s <= b.bound) AS bucket_count,
       g.duration_sum, g.request_count
FROM g CROSS JOIN b
