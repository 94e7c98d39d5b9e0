WITH
-- include measurements
, deletes AS (SELECT table_name, row_id FROM change_requests WHERE op = 'delete'),
shown AS (SELECT report_id, patient_id, report_date, lab_name, biomarker, value FROM measurements)
SELECT 'period' AS lookup, * FROM shown WHERE report_date BETWEEN '2026-01-01' AND '2026-01-31'
UNION ALL
SELECT 'patient', * FROM shown
WHERE patient_id IN (SELECT row_id FROM deletes WHERE table_name = 'patients')
UNION ALL
SELECT 'report', * FROM shown
WHERE report_id IN (SELECT row_id FROM deletes WHERE table_name = 'analysis_reports')
