SELECT b.id AS result_id, report_id, b.biomarker_name, value, patient_id, lab_name, report_date,
       urgency
FROM biomarker_results b
JOIN analysis_reports r ON r.id = b.report_id
LEFT JOIN red_flag_thresholds f ON f.biomarker_name = b.biomarker_name
WHERE is_red_flag
