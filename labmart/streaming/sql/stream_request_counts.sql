WITH
-- include routed_requests
SELECT method, route, status, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM requests
GROUP BY ALL
