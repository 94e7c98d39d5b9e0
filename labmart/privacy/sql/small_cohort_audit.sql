WITH
-- include measurements
SELECT age_band, sex, segment, lab_name, count(DISTINCT patient_id) AS patients,
       count(*) AS analyses, count(DISTINCT patient_id) FILTER (has_red_flags) AS flagged_patients
FROM analyses
GROUP BY ALL
HAVING count(DISTINCT patient_id) < 5
