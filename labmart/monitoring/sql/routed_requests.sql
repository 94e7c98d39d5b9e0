-- Each request once, with its route, its usable duration and the tick at or after it.
requests AS (
    SELECT DISTINCT *,
           if(path IN ('/', '/health', '/metrics', '/ingest', '/stats'), path, 'other') AS route,
           if(isfinite(duration_s) AND duration_s >= 0, duration_s, NULL) AS seconds,
           (epoch_us(ts) + 9999999) // 10000000 AS tick
    FROM http_requests
),
buckets AS (
    SELECT le, le::DOUBLE AS bound, lag(bound, 1, 0) OVER (ORDER BY bound) AS previous_bound
    FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
                 '2.5', '5.0', '7.5', '10.0', '+Inf']) AS labels (le)
)
