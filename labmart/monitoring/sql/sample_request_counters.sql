WITH
-- include routed_requests
, grid AS (
    SELECT method, route, status,
           unnest(generate_series(min(tick), (SELECT max(tick) FROM requests))) AS tick
    FROM requests GROUP BY method, route, status
)
SELECT DISTINCT method, route, status, to_timestamp(tick * 10) AS ts,
       count(request_id) OVER (PARTITION BY method, route, status ORDER BY tick) AS value
FROM (FROM grid UNION ALL BY NAME FROM requests)
