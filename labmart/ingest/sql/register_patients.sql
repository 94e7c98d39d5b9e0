-- Without id, which is generated for new patients.
WITH
-- include scored_submissions
, everyone AS (
    SELECT pseudonym, age, sex, segment, false AS is_new FROM patients
    UNION ALL
    SELECT patient_ref, age, sex, segment, true FROM accepted
    WHERE patient_ref IS NOT NULL AND patient_ref NOT IN (SELECT pseudonym FROM patients)
    QUALIFY row_number() OVER (PARTITION BY patient_ref ORDER BY received_at, submission_id) = 1
)
SELECT *, (SELECT count(*) FROM accepted WHERE patient_ref = pseudonym) AS submissions
FROM everyone
