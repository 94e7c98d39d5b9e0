WITH
-- include unlabelled_samples
, coloured AS (
    SELECT *, CASE WHEN value >= 0.6 THEN 'red' WHEN value >= 0.3 THEN 'orange' ELSE 'green' END
                  AS band,
           row_number() OVER (PARTITION BY instance ORDER BY ts)
           - row_number() OVER (PARTITION BY instance, band ORDER BY ts) AS island
    FROM samples WHERE metric = 'redflag_rate'
)
SELECT instance, min(ts) AS started_at, max(ts) AS last_seen_at, band, count(*) AS samples,
       max(value) AS peak
FROM coloured
GROUP BY instance, band, island
