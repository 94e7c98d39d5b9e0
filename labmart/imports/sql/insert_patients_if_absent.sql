WITH
-- include import_cells
, offered AS MATERIALIZED (
    SELECT line_id, body ->> 'pseudonym' AS pseudonym, try_cast(body ->> 'age' AS SMALLINT) AS age,
           body ->> 'sex' AS sex, body ->> 'segment' AS segment
    FROM lines
    WHERE table_name = 'patients' AND line_id NOT IN (
        SELECT line_id FROM cells
        WHERE column_name IN ('pseudonym', 'age', 'sex', 'segment')
          AND coalesce(type_fault, missing_fault, value_fault) IS NOT NULL)
)
SELECT pseudonym, age, sex, segment, line_id,
       count(*) OVER (PARTITION BY pseudonym) - 1 AS lines_ignored
FROM (FROM patients UNION ALL BY NAME FROM offered)
QUALIFY row_number() OVER (PARTITION BY pseudonym ORDER BY line_id NULLS FIRST) = 1
