WITH
-- include routed_requests
SELECT path, le, count(*) FILTER (seconds <= bound) AS bucket_count, count(*) AS total_count,
       sum(seconds) AS total_seconds
FROM requests JOIN buckets ON seconds IS NOT NULL
GROUP BY ALL
