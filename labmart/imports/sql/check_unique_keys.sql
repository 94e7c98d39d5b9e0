WITH
-- include import_cells
,
-- include stored_keys
SELECT table_name, column_name, raw AS key_value, count(*) - count(line_id) AS stored_rows,
       count(line_id) AS lines, min(line_id) AS first_line_id
FROM (FROM stored_keys
      UNION ALL BY NAME
      FROM cells JOIN unique_columns USING (table_name, column_name))
WHERE raw IS NOT NULL
GROUP BY table_name, column_name, raw
HAVING count(*) > 1
