WITH
-- include unlabelled_samples
SELECT metric, instance, ts, value,
       CASE WHEN metric = 'redflag_rate' AND value >= 0.6 THEN 'red'
            WHEN metric = 'redflag_rate' AND value >= 0.3 THEN 'orange'
            WHEN metric = 'redflag_rate' THEN 'green'
            WHEN metric = 'pg_up' AND value = 0 THEN 'DOWN'
            WHEN metric = 'pg_up' AND value = 1 THEN 'UP' END AS display
FROM recent
WHERE metric IN ('ingestions_total', 'red_flags_total', 'oltp_analyses_total',
                 'warehouse_fact_rows_total', 'redflag_rate', 'pg_up')
QUALIFY ts = max(ts) OVER (PARTITION BY metric, instance)
