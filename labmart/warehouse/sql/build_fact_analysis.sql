-- Without the surrogate keys, as their numbering is open.
WITH
-- include measurements
SELECT id AS analysis_uuid, strftime(report_date, '%Y%m%d')::INT AS date_key,
       patient_id AS patient_uuid, lab_name, optimality_score, biological_age, total_biomarkers,
       red_flag_count, has_red_flags, extraction_confidence
FROM analyses
