WITH
-- include measurements
, days AS (
    SELECT patient_id, biomarker, report_date, bool_and(status = 'BELOW_OPTIMAL') AS deficient
    FROM measurements WHERE status IN ('BELOW_OPTIMAL', 'OPTIMAL', 'ABOVE_OPTIMAL')
    GROUP BY ALL
),
ends AS (
    SELECT *, min(report_date) FILTER (NOT deficient)
              OVER (PARTITION BY patient_id, biomarker ORDER BY report_date DESC) AS ended_on
    FROM days
)
SELECT patient_id, biomarker, min(report_date) AS start_date, max(report_date) AS end_date,
       count(*) AS test_days, ended_on
FROM ends WHERE deficient
GROUP BY patient_id, biomarker, ended_on
HAVING count(*) >= 2
