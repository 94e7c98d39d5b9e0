-- The rate of each series of "counters" at each tick, over the range that its "seconds" gives.
in_range AS (
    SELECT *, unnest(generate_series((epoch_us(ts) + 9999999) // 10000000,
                                     (epoch_us(ts) + seconds * 1000000) // 10000000)) AS tick
    FROM (SELECT DISTINCT * FROM counters WHERE isfinite(value) AND value >= 0)
),
stepped AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, instance, method, path, status, le, tick
                               ORDER BY ts) AS previous
    FROM in_range
),
ranges AS (
    SELECT metric, instance, method, path, status, le, tick, seconds,
           sum(if(value < previous, value, value - previous)) AS increase,
           arg_min(value, ts) AS first_value, count(*) - 1 AS gaps,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
           epoch_us(min(ts)) - (tick * 10 - seconds) * 1000000 AS to_start,
           tick * 10000000 - epoch_us(max(ts)) AS to_end
    FROM stepped
    GROUP BY metric, instance, method, path, status, le, tick, seconds
    HAVING count(*) >= 2
),
rates AS (
    SELECT *, to_timestamp(tick * 10) AS ts,
           if(to_start * gaps >= 1.1 * span, span / gaps / 2, to_start) AS open_head,
           if(increase > 0, least(open_head, span * first_value / increase), open_head) AS head,
           if(to_end * gaps >= 1.1 * span, span / gaps / 2, to_end) AS tail,
           increase * (span + head + tail) / span / seconds AS rate
    FROM ranges
)
