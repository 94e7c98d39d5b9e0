SELECT report_id, report_date, pseudonym, count(*) OVER (PARTITION BY report_id) AS red_flags,
       b.biomarker_name, value, urgency, message, validated_by
FROM biomarker_results b
JOIN analysis_reports r ON r.id = b.report_id
LEFT JOIN patients p ON p.id = r.patient_id
LEFT JOIN red_flag_thresholds f ON f.biomarker_name = b.biomarker_name
WHERE is_red_flag
QUALIFY row_number() OVER (
    PARTITION BY report_id
    ORDER BY CASE urgency WHEN 'URGENT' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 ELSE 4 END,
             b.id) = 1
