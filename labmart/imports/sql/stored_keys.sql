-- The store's unique columns with their values, and its links.
unique_columns (table_name, column_name) AS (
    SELECT DISTINCT table_name, 'id' FROM declared
    UNION ALL VALUES ('biomarker_thresholds', 'name'), ('red_flag_thresholds', 'biomarker_name'),
                     ('patients', 'pseudonym')
),
stored_keys (table_name, column_name, raw) AS (
    SELECT 'biomarker_thresholds', unnest(['id', 'name']), unnest([id, name])
    FROM biomarker_thresholds
    UNION ALL
    SELECT 'red_flag_thresholds', unnest(['id', 'biomarker_name']), unnest([id, biomarker_name])
    FROM red_flag_thresholds
    UNION ALL SELECT 'patients', unnest(['id', 'pseudonym']), unnest([id, pseudonym]) FROM patients
    UNION ALL SELECT 'recommendations', 'id', id FROM recommendations
    UNION ALL SELECT 'analysis_reports', 'id', id FROM analysis_reports
    UNION ALL SELECT 'biomarker_results', 'id', id FROM biomarker_results
),
links (column_name, parent) AS (VALUES
    ('biomarker_id', 'biomarker_thresholds'),
    ('patient_id', 'patients'),
    ('report_id', 'analysis_reports')
)
