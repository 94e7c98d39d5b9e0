WITH
-- include unlabelled_samples
SELECT instance, metric AS probe, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
       count(*) AS probes, count(*) FILTER (value = 0) AS failures, avg(value) AS availability,
       if(arg_max(value, ts) = 1, 'UP', 'DOWN') AS status
FROM samples WHERE metric IN ('up', 'pg_up') AND value IN (0, 1)
GROUP BY 1, 2, 3
