-- Each finite sample of a series without labels, once, and those of the last half hour.
samples AS (
    SELECT DISTINCT metric, instance, ts, value FROM metric_samples
    WHERE isfinite(value) AND method IS NULL AND path IS NULL AND status IS NULL AND le IS NULL
),
recent AS (FROM samples WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 30 MINUTES)
