WITH sources AS (
    SELECT 'analysis_reports' AS source_table, id AS report_id, true AS listed FROM analysis_reports
    UNION ALL
    SELECT 'biomarker_results', report_id, biomarker_name IN (SELECT name FROM biomarker_thresholds)
    FROM biomarker_results
)
SELECT source_table, date_trunc('month', r.report_date)::DATE AS month,
       CASE WHEN r.id IS NULL THEN 'no_report'
            WHEN p.id IS NULL THEN 'no_patient'
            WHEN NOT listed THEN 'unknown_biomarker'
            WHEN r.lab_name IS NULL THEN 'loaded_without_lab'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count
FROM sources s
LEFT JOIN analysis_reports r ON r.id = s.report_id
LEFT JOIN patients p ON p.id = r.patient_id
GROUP BY ALL
