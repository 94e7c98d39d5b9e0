SELECT row_number() OVER (ORDER BY sha256('42:' || id))::INT AS pick, id, pseudonym
FROM patients
QUALIFY pick <= 25
