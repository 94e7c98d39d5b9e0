WITH
-- include measurements
, days AS (
    FROM measurements WHERE value IS NOT NULL
    QUALIFY result_id = max(result_id) OVER (PARTITION BY patient_id, biomarker, report_date)
)
SELECT patient_id, biomarker, count(*) OVER (PARTITION BY patient_id, biomarker) AS test_days,
       report_date AS latest_date, value AS latest_value, status AS latest_status,
       lead(report_date) OVER backwards AS previous_date,
       lead(value) OVER backwards AS previous_value,
       (value - previous_value)::DECIMAL(13, 4) AS value_change
FROM days
WINDOW backwards AS (PARTITION BY patient_id, biomarker ORDER BY report_date DESC)
QUALIFY row_number() OVER backwards = 1
