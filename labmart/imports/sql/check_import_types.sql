WITH
-- include import_cells
SELECT line_id, table_name, column_name, type_fault AS rule, raw AS raw_value
FROM cells WHERE type_fault IS NOT NULL
