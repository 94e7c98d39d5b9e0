-- Every patient after the valid updates, applied in order of time and then id.
valid_updates AS (
    SELECT DISTINCT * FROM change_requests
    WHERE table_name = 'patients' AND op = 'update'
      AND (list_contains(set_columns, 'age') AND age NOT BETWEEN 0 AND 120
           OR list_contains(set_columns, 'sex') AND sex NOT IN ('M', 'F')
           OR list_contains(set_columns, 'segment') AND length(segment) > 40) IS NOT TRUE
),
versions AS (
    SELECT id AS row_id, ['age', 'sex', 'segment'] AS set_columns, * FROM patients
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step FROM valid_updates
),
updated_patients AS (
    SELECT row_id AS id, max(pseudonym) AS pseudonym,
           last(age ORDER BY step NULLS FIRST) FILTER (list_contains(set_columns, 'age')) AS age,
           last(sex ORDER BY step NULLS FIRST) FILTER (list_contains(set_columns, 'sex')) AS sex,
           last(segment ORDER BY step NULLS FIRST) FILTER (list_contains(set_columns, 'segment'))
               AS segment,
           max(created_at) AS created_at, coalesce(max(changed_at), max(updated_at)) AS updated_at,
           count(step) AS updates
    FROM versions
    WHERE row_id IN (SELECT id FROM patients)
    GROUP BY row_id
)
