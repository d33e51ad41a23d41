-- Requests per raw path, method and status, scraper calls left out.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_log WHERE path <> '/metrics')
SELECT path, method, status_code, count(*) AS requests FROM r GROUP BY ALL
