SELECT DISTINCT * FROM metric_samples
WHERE isfinite(value)
QUALIFY ts = max(ts) OVER (PARTITION BY metric, instance, method, path, status, le)
