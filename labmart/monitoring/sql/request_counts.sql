SELECT method, path, status, count(DISTINCT request_id) AS requests
FROM http_requests
GROUP BY ALL
