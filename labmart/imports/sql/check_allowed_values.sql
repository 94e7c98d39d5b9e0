WITH
-- include import_cells
SELECT line_id, table_name, column_name, value_fault AS rule, raw AS raw_value
FROM cells WHERE value_fault IS NOT NULL
