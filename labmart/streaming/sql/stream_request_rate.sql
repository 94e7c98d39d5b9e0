WITH
-- include routed_requests
, windowed AS (
    SELECT route, status, epoch_us(ts) // 10000000 - unnest(range(6)) AS start_tick FROM requests
)
SELECT route, to_timestamp(start_tick * 10) AS window_start, count(*) AS requests,
       count(*) / 60 AS rate, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
FROM windowed
GROUP BY route, start_tick
