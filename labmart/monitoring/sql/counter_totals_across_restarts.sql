WITH
-- include unlabelled_samples
, stepped AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, instance ORDER BY ts) AS previous
    FROM samples WHERE metric IN ('ingestions_total', 'red_flags_total')
)
SELECT metric, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
       sum(if(value < previous, value, value - previous)) AS increase,
       count(*) FILTER (value < previous) AS resets, count(DISTINCT instance) AS instances
FROM stepped WHERE previous IS NOT NULL
GROUP BY 1, 2
