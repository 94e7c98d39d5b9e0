WITH
-- include import_cells
SELECT line_id, table_name, column_name, missing_fault AS rule
FROM cells WHERE missing_fault IS NOT NULL
