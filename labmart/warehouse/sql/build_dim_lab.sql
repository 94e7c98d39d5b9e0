-- Without lab_key, as it is open which lab gets which number.
SELECT DISTINCT lab_name FROM analysis_reports WHERE lab_name IS NOT NULL
