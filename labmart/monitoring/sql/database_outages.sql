WITH
-- include unlabelled_samples
, probes AS (
    SELECT *,
           min(ts) FILTER (value = 1) OVER (PARTITION BY instance ORDER BY ts DESC) AS recovered_at
    FROM samples WHERE metric = 'pg_up'
)
SELECT instance, min(ts) AS started_at, recovered_at, count(*) AS down_samples,
       (epoch_us(recovered_at) - epoch_us(min(ts))) / 1e6 AS seconds
FROM probes WHERE value = 0
GROUP BY instance, recovered_at
