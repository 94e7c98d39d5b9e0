-- The store once the submissions are ingested (all_*), and what the erasures then leave of it.
deletes AS (SELECT table_name, row_id FROM change_requests WHERE op = 'delete'),
all_patients AS (
    SELECT id, pseudonym,
           id IN (SELECT row_id FROM deletes WHERE table_name = 'patients') AS erased
    FROM patients
    UNION ALL
    SELECT DISTINCT 'new ' || patient_ref, patient_ref, false FROM accepted
    WHERE patient_ref IS NOT NULL AND patient_ref NOT IN (SELECT pseudonym FROM patients)
),
all_reports AS (
    SELECT id, patient_id, lab_name, report_date FROM analysis_reports
    UNION ALL
    SELECT submission_id, p.id, lab_name, report_date
    FROM accepted LEFT JOIN all_patients p ON pseudonym = patient_ref
),
all_results AS (
    SELECT report_id, biomarker_name FROM biomarker_results
    UNION ALL
    SELECT submission_id, biomarker_name FROM scored JOIN accepted USING (submission_id)
),
marked_reports AS (
    SELECT r.*, p.id IS NOT NULL AS has_patient,
           p.erased IS TRUE
           OR r.id IN (SELECT row_id FROM deletes WHERE table_name = 'analysis_reports') AS erased
    FROM all_reports r LEFT JOIN all_patients p ON p.id = r.patient_id
),
reports AS (SELECT * FROM marked_reports WHERE NOT erased),
kept_results AS (
    SELECT * FROM all_results LEFT JOIN marked_reports ON id = report_id WHERE erased IS NOT TRUE
)
