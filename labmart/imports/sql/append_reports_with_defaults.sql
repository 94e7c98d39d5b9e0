-- Without id, which is generated where a line omits it.
WITH
-- include import_cells
, appended AS MATERIALIZED (
    SELECT *, json_keys(body) AS given FROM lines
    WHERE table_name = 'analysis_reports' AND line_id NOT IN (
        SELECT line_id FROM cells WHERE type_fault IS NOT NULL OR missing_fault IS NOT NULL)
)
SELECT line_id, body ->> 'id' AS given_id, body ->> 'patient_id' AS patient_id,
       body ->> 'lab_name' AS lab_name, (body ->> 'report_date')::DATE AS report_date,
       (body ->> 'optimality_score')::DECIMAL(5, 2) AS optimality_score,
       if('has_red_flags' IN given, (body ->> 'has_red_flags')::BOOLEAN, false) AS has_red_flags,
       if('red_flag_count' IN given, (body ->> 'red_flag_count')::SMALLINT, 0::SMALLINT)
           AS red_flag_count,
       if('created_at' IN given, (body ->> 'created_at')::TIMESTAMPTZ, received_at) AS created_at
FROM appended
