-- Without patient_key, as it is open which patient gets which number.
WITH
-- include measurements
SELECT id AS patient_uuid, pseudonym, sex, age_band, segment FROM people
