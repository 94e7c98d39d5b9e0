WITH named AS (SELECT table_name, row_id FROM change_requests WHERE op = 'delete'),
gone_patients AS (
    SELECT id FROM patients WHERE id IN (SELECT row_id FROM named WHERE table_name = 'patients')
),
gone_reports AS (
    SELECT id, id IN (SELECT row_id FROM named WHERE table_name = 'analysis_reports') AS requested
    FROM analysis_reports
    WHERE requested OR patient_id IN (FROM gone_patients)
)
SELECT 'patients' AS table_name, id, 'requested' AS cause FROM gone_patients
UNION ALL
SELECT 'analysis_reports', id, if(requested, 'requested', 'cascade') FROM gone_reports
UNION ALL
SELECT 'biomarker_results', id, 'cascade' FROM biomarker_results
WHERE report_id IN (SELECT id FROM gone_reports)
