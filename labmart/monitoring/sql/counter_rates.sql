WITH counters AS (
    SELECT *, 60::BIGINT AS seconds FROM metric_samples
    WHERE metric IN ('http_requests_total', 'ingestions_total', 'red_flags_total')
),
-- include sliding_rates
SELECT metric, instance, method, path, status, le, ts, rate FROM rates
