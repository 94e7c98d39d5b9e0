WITH
-- include import_cells
, all_cells (table_name, column_name, raw, line_id) AS (
    SELECT table_name, column_name, raw, line_id FROM cells
    UNION ALL SELECT 'biomarker_thresholds', 'id', id, NULL FROM biomarker_thresholds
    UNION ALL SELECT 'recommendations', 'biomarker_id', biomarker_id, NULL FROM recommendations
    UNION ALL SELECT 'patients', 'id', id, NULL FROM patients
    UNION ALL SELECT 'analysis_reports', 'patient_id', patient_id, NULL FROM analysis_reports
    UNION ALL SELECT 'analysis_reports', 'id', id, NULL FROM analysis_reports
    UNION ALL SELECT 'biomarker_results', 'report_id', report_id, NULL FROM biomarker_results
),
-- include stored_keys
SELECT table_name, column_name, raw AS missing_id, count(*) - count(line_id) AS stored_rows,
       count(line_id) AS lines
FROM all_cells child JOIN links USING (column_name)
WHERE raw IS NOT NULL AND NOT EXISTS (
    FROM all_cells p WHERE p.table_name = parent AND p.column_name = 'id' AND p.raw = child.raw)
GROUP BY table_name, column_name, raw
