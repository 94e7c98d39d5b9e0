WITH
-- include import_cells
,
-- include stored_keys
, alone AS (
    SELECT line_id, table_name, max(raw) FILTER (column_name = 'id') AS id,
           max(raw) FILTER (parent IS NOT NULL) AS link, max(parent) AS parent,
           CASE WHEN count(type_fault) > 0 THEN 'bad_type'
                WHEN count(missing_fault) > 0 THEN 'missing'
                WHEN count(value_fault) > 0 THEN 'bad_value' END AS fault
    FROM cells LEFT JOIN links USING (column_name)
    GROUP BY line_id, table_name
),
duplicates AS (
    SELECT line_id
    FROM (FROM stored_keys
          UNION ALL BY NAME
          FROM cells JOIN unique_columns USING (table_name, column_name)
          WHERE raw IS NOT NULL AND line_id IN (SELECT line_id FROM alone WHERE fault IS NULL))
    QUALIFY line_id IS NOT NULL AND row_number() OVER (
        PARTITION BY table_name, column_name, raw ORDER BY line_id NULLS FIRST) > 1
),
candidates AS (FROM alone WHERE fault IS NULL AND line_id NOT IN (FROM duplicates)),
inserted AS (
    WITH RECURSIVE linked AS (
        FROM candidates c
        WHERE link IS NULL OR EXISTS (
            FROM stored_keys s
            WHERE s.table_name = c.parent AND column_name = 'id' AND raw = c.link)
        UNION
        SELECT c.* FROM candidates c JOIN linked p ON p.table_name = c.parent AND p.id = c.link
    )
    SELECT line_id FROM linked
)
SELECT i.line_id, i.table_name,
       CASE WHEN a.line_id IS NULL THEN 'unreadable'
            WHEN fault IS NOT NULL THEN fault
            WHEN i.line_id IN (FROM duplicates) THEN 'duplicate'
            WHEN i.line_id IN (FROM inserted) THEN 'inserted'
            ELSE 'orphan' END AS outcome
FROM import_rows i LEFT JOIN alone a ON a.line_id = i.line_id
