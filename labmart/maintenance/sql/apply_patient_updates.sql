WITH
-- include updated_patients
FROM updated_patients
