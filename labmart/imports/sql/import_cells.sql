-- The store's columns, the readable import lines, and one checked cell per line and column.
declared (table_name, column_name, kind, size, required, allowed) AS (VALUES
    ('biomarker_thresholds', 'name', 'text', 200, true, NULL),
    ('biomarker_thresholds', 'unit', 'text', 50, false, NULL),
    ('biomarker_thresholds', 'category', 'text', 100, false, NULL),
    ('biomarker_thresholds', 'optimal_min', 'amount', NULL, false, NULL),
    ('biomarker_thresholds', 'optimal_max', 'amount', NULL, false, NULL),
    ('biomarker_thresholds', 'lab_ref_min', 'amount', NULL, false, NULL),
    ('biomarker_thresholds', 'lab_ref_max', 'amount', NULL, false, NULL),
    ('biomarker_thresholds', 'priority', 'smallint', NULL, false, NULL),
    ('biomarker_thresholds', 'version', 'text', 20, false, NULL),
    ('biomarker_thresholds', 'is_active', 'boolean', NULL, false, NULL),
    ('biomarker_thresholds', 'updated_at', 'timestamp', NULL, false, NULL),
    ('red_flag_thresholds', 'biomarker_name', 'text', 200, true, NULL),
    ('red_flag_thresholds', 'unit', 'text', 50, false, NULL),
    ('red_flag_thresholds', 'red_flag_low', 'amount', NULL, false, NULL),
    ('red_flag_thresholds', 'red_flag_high', 'amount', NULL, false, NULL),
    ('red_flag_thresholds', 'urgency', 'text', 20, true, ['URGENT', 'HIGH', 'MEDIUM']),
    ('red_flag_thresholds', 'validated_by', 'text', 200, false, NULL),
    ('red_flag_thresholds', 'validated_at', 'date', NULL, false, NULL),
    ('red_flag_thresholds', 'is_active', 'boolean', NULL, false, NULL),
    ('recommendations', 'biomarker_id', 'uuid', NULL, true, NULL),
    ('recommendations', 'type', 'text', 20, true, ['cure', 'diet', 'lifestyle']),
    ('recommendations', 'description', 'text', NULL, true, NULL),
    ('recommendations', 'condition', 'text', 20, false, ['BELOW_OPTIMAL', 'ABOVE_OPTIMAL', 'BOTH']),
    ('recommendations', 'product_name', 'text', 200, false, NULL),
    ('recommendations', 'is_active', 'boolean', NULL, false, NULL),
    ('patients', 'pseudonym', 'text', 40, true, NULL),
    ('patients', 'age', 'smallint', NULL, false, NULL),
    ('patients', 'sex', 'text', 1, false, ['M', 'F']),
    ('patients', 'segment', 'text', 40, false, NULL),
    ('patients', 'updated_at', 'timestamp', NULL, false, NULL),
    ('analysis_reports', 'patient_id', 'uuid', NULL, false, NULL),
    ('analysis_reports', 'lab_name', 'text', 100, false, NULL),
    ('analysis_reports', 'report_date', 'date', NULL, true, NULL),
    ('analysis_reports', 'total_biomarkers', 'smallint', NULL, false, NULL),
    ('analysis_reports', 'optimality_score', 'score', NULL, false, NULL),
    ('analysis_reports', 'biological_age', 'score', NULL, false, NULL),
    ('analysis_reports', 'has_red_flags', 'boolean', NULL, false, NULL),
    ('analysis_reports', 'red_flag_count', 'smallint', NULL, false, NULL),
    ('analysis_reports', 'extraction_confidence', 'share', NULL, false, NULL),
    ('biomarker_results', 'report_id', 'uuid', NULL, true, NULL),
    ('biomarker_results', 'biomarker_name', 'text', 200, true, NULL),
    ('biomarker_results', 'value', 'amount', NULL, false, NULL),
    ('biomarker_results', 'unit', 'text', 50, false, NULL),
    ('biomarker_results', 'lab_status', 'text', 20, false, NULL),
    ('biomarker_results', 'optimality_status', 'text', 20, false, NULL),
    ('biomarker_results', 'is_red_flag', 'boolean', NULL, false, NULL)
),
store_columns AS (
    FROM declared
    UNION ALL SELECT DISTINCT table_name, 'id', 'uuid', NULL, true, NULL FROM declared
    UNION ALL SELECT DISTINCT table_name, 'created_at', 'timestamp', NULL, false, NULL FROM declared
),
lines AS MATERIALIZED (
    SELECT * FROM import_rows
    WHERE table_name IN (SELECT table_name FROM declared)
      AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
),
cells AS MATERIALIZED (
    SELECT line_id, received_at, c.*,
           list_contains(json_keys(body), column_name) AS given,
           json_extract_string(body, column_name) AS raw,
           regexp_full_match(raw, CASE kind
               WHEN 'text' THEN '(?s).*'
               WHEN 'uuid' THEN '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'
               WHEN 'boolean' THEN 'true|false'
               WHEN 'date' THEN '\d{4}-\d\d-\d\d'
               WHEN 'timestamp' THEN '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'
               WHEN 'smallint' THEN '[+-]?\d+'
               ELSE '[+-]?\d+(\.\d+)?' END) AS has_form,
           CASE WHEN raw IS NULL THEN NULL
                WHEN NOT has_form THEN 'malformed'
                WHEN kind IN ('date', 'timestamp')
                     AND (try_cast(raw[:10] AS DATE) IS NULL OR raw LIKE '0000%') THEN 'malformed'
                WHEN kind = 'smallint' AND try_cast(raw AS SMALLINT) IS NULL
                     OR kind = 'amount' AND try_cast(raw AS DECIMAL(12, 4)) IS NULL
                     OR kind = 'score' AND try_cast(raw AS DECIMAL(5, 2)) IS NULL
                     OR kind = 'share' AND try_cast(raw AS DECIMAL(4, 3)) IS NULL THEN 'overflow'
                WHEN length(raw) > size THEN 'too_long' END AS type_fault,
           CASE WHEN required AND given AND raw IS NULL THEN 'explicit_null'
                WHEN required AND NOT given AND column_name <> 'id' THEN 'omitted'
                END AS missing_fault,
           CASE WHEN NOT list_contains(allowed, raw) THEN 'list'
                WHEN has_form AND column_name = 'priority'
                     AND try_cast(raw AS DOUBLE) NOT BETWEEN 1 AND 5 THEN 'range'
                WHEN has_form AND column_name = 'age'
                     AND try_cast(raw AS DOUBLE) NOT BETWEEN 0 AND 120 THEN 'range'
                END AS value_fault
    FROM lines JOIN store_columns c USING (table_name)
)
