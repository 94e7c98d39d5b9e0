WITH
-- include updated_patients
SELECT id, pseudonym, age, sex, segment,
       coalesce((age // 10 * 10) || '-' || (age // 10 * 10 + 9), 'unknown') AS age_band, updated_at
FROM updated_patients
WHERE id NOT IN (SELECT row_id FROM change_requests WHERE table_name = 'patients' AND op = 'delete')
