WITH counters AS (
    SELECT *, 60::BIGINT AS seconds FROM metric_samples WHERE metric = 'http_requests_total'
),
-- include sliding_rates
SELECT path, ts, sum(rate) AS rate, count(*) AS series FROM rates GROUP BY path, ts
