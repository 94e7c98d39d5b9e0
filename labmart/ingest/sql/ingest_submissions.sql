WITH
-- include scored_submissions
SELECT submission_id AS analysis_id, lab_name AS lab, score AS optimality_score, biological_age,
       flagged::INT AS red_flags, totals.results::INT AS biomarkers
FROM accepted JOIN totals USING (submission_id)
