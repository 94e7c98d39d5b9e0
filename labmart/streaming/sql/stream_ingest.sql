WITH
-- include scored_submissions
SELECT submission_id AS id, patient_ref AS pseudonym, report_date,
       totals.results::SMALLINT AS total_biomarkers, score AS optimality_score,
       flagged::SMALLINT AS red_flag_count, flagged > 0 AS has_red_flags
FROM accepted JOIN totals USING (submission_id)
