WITH
-- include measurements
, retests AS (
    FROM measurements WHERE value IS NOT NULL
    QUALIFY result_id = min(result_id) OVER (PARTITION BY patient_id, biomarker, report_date)
)
SELECT f.result_id, f.patient_id, f.biomarker, f.report_date, n.result_id AS next_result_id,
       n.value AS next_value, (n.report_date - f.report_date)::INT AS days_to_retest,
       CASE WHEN n.result_id IS NOT NULL THEN n.is_red_flag IS TRUE END AS still_flagged
FROM (FROM measurements WHERE is_red_flag) f
ASOF LEFT JOIN retests n
    ON n.patient_id = f.patient_id AND n.biomarker = f.biomarker AND f.report_date < n.report_date
