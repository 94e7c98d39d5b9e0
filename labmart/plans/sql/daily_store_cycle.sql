WITH
-- include scored_submissions
,
-- include ingested_then_erased
, retired AS (
    SELECT id FROM biomarker_thresholds
    WHERE id IN (SELECT row_id FROM deletes WHERE table_name = 'biomarker_thresholds')
),
thresholds AS (SELECT * FROM biomarker_thresholds WHERE id NOT IN (FROM retired))
SELECT unnest(['biomarker_thresholds', 'dim_biomarker']) AS table_name, count(*) AS row_count
FROM thresholds
UNION ALL SELECT 'red_flag_thresholds', count(*) FROM red_flag_thresholds
UNION ALL SELECT 'recommendations', count(*) FROM recommendations
          WHERE biomarker_id NOT IN (FROM retired)
UNION ALL SELECT unnest(['patients', 'dim_patient']), count(*) FROM all_patients WHERE NOT erased
UNION ALL SELECT 'analysis_reports', count(*) FROM reports
UNION ALL SELECT 'biomarker_results', count(*) FROM kept_results
UNION ALL SELECT 'dim_date', count(DISTINCT report_date) FROM reports
UNION ALL SELECT 'dim_lab', count(DISTINCT lab_name) FROM reports
UNION ALL SELECT 'fact_analysis', count(*) FROM reports WHERE has_patient
UNION ALL SELECT 'fact_biomarker_measurement', count(*) FROM kept_results
          WHERE has_patient AND biomarker_name IN (SELECT name FROM thresholds)
