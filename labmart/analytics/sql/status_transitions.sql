WITH
-- include measurements
, days AS (
    FROM measurements WHERE status IN ('BELOW_OPTIMAL', 'OPTIMAL', 'ABOVE_OPTIMAL')
    QUALIFY result_id = max(result_id) OVER (PARTITION BY patient_id, biomarker, report_date)
),
steps AS (
    SELECT patient_id, biomarker, status AS from_status, lead(status) OVER series AS to_status,
           lead(report_date) OVER series - report_date AS elapsed
    FROM days
    WINDOW series AS (PARTITION BY patient_id, biomarker ORDER BY report_date)
)
SELECT biomarker, from_status, to_status, count(*) AS transitions,
       count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY biomarker, from_status) AS share,
       avg(elapsed) AS avg_days
FROM steps WHERE to_status IS NOT NULL
GROUP BY biomarker, from_status, to_status
