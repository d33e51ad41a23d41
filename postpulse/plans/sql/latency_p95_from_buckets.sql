-- p95 per path and method interpolated inside the histogram bucket holding rank 0.95 n.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_log WHERE path <> '/metrics'),
b AS (SELECT * FROM (VALUES (1, 0.005), (2, 0.01), (3, 0.025), (4, 0.05), (5, 0.075), (6, 0.1), (7, 0.25),
        (8, 0.5), (9, 0.75), (10, 1.0), (11, 2.5), (12, 5.0), (13, 7.5), (14, 10.0), (15, 'inf'::DOUBLE)) v(i, bound)),
c AS (SELECT r.path, r.method, b.i, b.bound, count(*) FILTER (WHERE r.duration_s <= b.bound) AS c
      FROM r CROSS JOIN b GROUP BY ALL),
n AS (SELECT path, method, count(*) AS n FROM r GROUP BY ALL),
w AS (SELECT c.*, n.n, 0.95 * n.n AS rnk,
             coalesce(lag(c.c) OVER (PARTITION BY c.path, c.method ORDER BY c.i), 0) AS c_below,
             coalesce(lag(c.bound) OVER (PARTITION BY c.path, c.method ORDER BY c.i), 0.0) AS lower
      FROM c JOIN n USING (path, method)),
f AS (SELECT *, row_number() OVER (PARTITION BY path, method ORDER BY i) AS k FROM w WHERE c >= rnk)
SELECT path, method, n AS requests,
       CASE WHEN i = 15 THEN 10.0 ELSE lower + (bound - lower) * (rnk - c_below) / (c - c_below) END AS p95
FROM f WHERE k = 1
