SELECT 'oltp' AS layer, 'biomarker_thresholds' AS table_name, 'id' AS key_column,
       count(*) AS row_count
FROM biomarker_thresholds
UNION ALL SELECT 'oltp', 'red_flag_thresholds', 'id', count(*) FROM red_flag_thresholds
UNION ALL SELECT 'oltp', 'recommendations', 'id', count(*) FROM recommendations
UNION ALL SELECT 'oltp', 'patients', 'id', count(*) FROM patients
UNION ALL SELECT 'oltp', 'analysis_reports', 'id', count(*) FROM analysis_reports
UNION ALL SELECT 'oltp', 'biomarker_results', 'id', count(*) FROM biomarker_results
UNION ALL VALUES
    ('warehouse', 'dim_date', 'date_key', 0),
    ('warehouse', 'dim_patient', 'patient_key', 0),
    ('warehouse', 'dim_biomarker', 'biomarker_key', 0),
    ('warehouse', 'dim_lab', 'lab_key', 0),
    ('warehouse', 'fact_analysis', 'analysis_key', 0),
    ('warehouse', 'fact_biomarker_measurement', 'measurement_key', 0)
