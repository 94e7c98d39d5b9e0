-- Without pseudonym and patient_id, which depend on the secret.
SELECT patient_ref, count(DISTINCT submission_id) AS submissions
FROM submissions WHERE patient_ref IS NOT NULL
GROUP BY patient_ref
