WITH
-- include routed_requests
, in_range AS (
    SELECT route, seconds, tick, unnest(range(tick, tick + 30)) AS at_tick FROM requests
),
histograms AS (
    SELECT route, at_tick, bound, previous_bound, count(*) FILTER (at_tick - tick < 6) / 60 AS rate,
           0.95 * count(seconds) AS rank, count(*) FILTER (seconds <= bound) AS reached
    FROM in_range JOIN buckets ON true
    GROUP BY route, at_tick, bound, previous_bound
),
stepped AS (
    SELECT *, lag(reached, 1, 0) OVER (PARTITION BY route, at_tick ORDER BY bound) AS below
    FROM histograms
)
SELECT route, to_timestamp(at_tick * 10) AS ts, rate,
       CASE WHEN rank = 0 THEN NULL
            WHEN isinf(bound) THEN 10
            ELSE previous_bound + (bound - previous_bound) * ((rank - below) / (reached - below))
            END AS p95_seconds
FROM stepped WHERE reached >= rank
QUALIFY bound = min(bound) OVER (PARTITION BY route, at_tick)
