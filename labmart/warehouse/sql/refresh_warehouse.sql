WITH
-- include measurements
, numbered (table_name, row_count, rows_without_lab) AS (
    SELECT 'dim_patient', count(*), 0 FROM patients
    UNION ALL SELECT 'dim_biomarker', count(*), 0 FROM biomarker_thresholds
    UNION ALL SELECT 'dim_lab', count(DISTINCT lab_name), 0 FROM analysis_reports
    UNION ALL SELECT 'fact_analysis', count(*), count(*) - count(lab_name) FROM analyses
    UNION ALL SELECT 'fact_biomarker_measurement', count(*), count(*) - count(lab_name)
              FROM measurements
)
SELECT table_name, row_count, row_count AS distinct_keys,
       CASE WHEN row_count > 0 THEN 1 END::BIGINT AS min_key, nullif(row_count, 0) AS max_key,
       rows_without_lab
FROM numbered
UNION ALL
SELECT 'dim_date', count(DISTINCT report_date), count(DISTINCT report_date),
       strftime(min(report_date), '%Y%m%d')::BIGINT, strftime(max(report_date), '%Y%m%d')::BIGINT, 0
FROM analysis_reports
