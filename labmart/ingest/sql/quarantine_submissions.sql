WITH faults AS (
    SELECT submission_id, received_at, unnest([
        CASE WHEN submission_id IN (SELECT id FROM analysis_reports) THEN 'already_stored' END,
        CASE WHEN report_date IS NULL THEN 'missing_report_date' END,
        CASE WHEN age < 0 OR age > 120 THEN 'age_range' END,
        CASE WHEN sex NOT IN ('M', 'F') THEN 'sex_value' END,
        CASE WHEN length(patient_ref) > 40 THEN 'patient_ref_length' END,
        CASE WHEN length(segment) > 40 THEN 'segment_length' END,
        CASE WHEN length(lab_name) > 100 THEN 'lab_name_length' END
    ]) AS reason
    FROM submissions
)
SELECT submission_id, reason, received_at, count(*) AS deliveries
FROM faults WHERE reason IS NOT NULL
GROUP BY ALL
