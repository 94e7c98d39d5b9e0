WITH
-- include import_cells
, converted AS (
    SELECT *, CASE WHEN type_fault IS NULL THEN raw END AS good
    FROM cells
    WHERE table_name = 'biomarker_results'
      AND column_name NOT IN ('id', 'lab_status', 'optimality_status')
)
SELECT line_id,
       max(good) FILTER (column_name = 'report_id') AS report_id,
       max(good) FILTER (column_name = 'biomarker_name') AS biomarker_name,
       (max(good) FILTER (column_name = 'value'))::DECIMAL(12, 4) AS value,
       max(good) FILTER (column_name = 'unit') AS unit,
       (max(good) FILTER (column_name = 'is_red_flag'))::BOOLEAN AS is_red_flag,
       (max(good) FILTER (column_name = 'created_at'))::TIMESTAMPTZ AS created_at,
       count(type_fault)::INT AS bad_values
FROM converted
GROUP BY line_id
