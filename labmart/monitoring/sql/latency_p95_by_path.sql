WITH counters AS (
    SELECT *, 300::BIGINT AS seconds FROM metric_samples
    WHERE metric = 'http_request_duration_seconds_bucket'
      AND (le = '+Inf' OR le = trim(le) AND isfinite(try_cast(le AS DOUBLE)))
),
-- include sliding_rates
, monotone AS (
    SELECT path, ts, try_cast(le AS DOUBLE) AS bound,
           max(sum(rate)) OVER (PARTITION BY path, ts ORDER BY bound) AS reached
    FROM rates GROUP BY path, ts, bound
),
ranked AS (
    SELECT *, lag(bound, 1, 0) OVER ascending AS previous_bound,
           lag(reached, 1, 0) OVER ascending AS below,
           0.95 * max(reached) FILTER (isinf(bound)) OVER (PARTITION BY path, ts) AS rank
    FROM monotone
    WINDOW ascending AS (PARTITION BY path, ts ORDER BY bound)
)
SELECT path, ts,
       CASE WHEN rank = 0 THEN NULL
            WHEN isinf(bound) THEN (
                SELECT max(m.bound) FROM monotone m
                WHERE m.path IS NOT DISTINCT FROM r.path AND m.ts = r.ts AND isfinite(m.bound))
            ELSE previous_bound + (bound - previous_bound) * ((rank - below) / (reached - below))
            END AS seconds
FROM ranked r WHERE reached >= rank * (1 - 1e-9)
QUALIFY bound = min(bound) OVER (PARTITION BY path, ts)
