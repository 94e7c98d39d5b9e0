WITH
-- include routed_requests
, histograms AS (
    SELECT route, to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start, bound,
           previous_bound, count(*) FILTER (seconds <= bound) AS reached, count(*) AS total,
           sum(seconds) AS total_seconds
    FROM requests JOIN buckets ON seconds IS NOT NULL
    GROUP BY ALL
),
stepped AS (
    SELECT *, lag(reached, 1, 0) OVER (PARTITION BY route, window_start ORDER BY bound) AS below,
           (0.95 * total - below) / (reached - below) AS part,
           if(isinf(bound), 10, previous_bound + (bound - previous_bound) * part) AS estimate
    FROM histograms
)
SELECT route, window_start, list(reached ORDER BY bound) AS bucket_counts, max(total) AS requests,
       max(total_seconds) AS total_seconds,
       arg_min(estimate, bound) FILTER (reached >= 0.95 * total) AS p95_seconds
FROM stepped
GROUP BY route, window_start
