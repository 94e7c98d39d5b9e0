WITH gathered AS (
    SELECT 'patients' AS table_name, *
    FROM (SELECT list(COLUMNS(['id', 'pseudonym', 'sex', 'age', 'segment'])::VARCHAR) FROM patients)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'biomarker_thresholds', *
    FROM (SELECT list(COLUMNS(['name', 'category', 'unit', 'optimal_min', 'optimal_max',
                               'priority'])::VARCHAR) FROM biomarker_thresholds)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'analysis_reports', *
    FROM (SELECT list(COLUMNS(* EXCLUDE created_at)::VARCHAR) FROM analysis_reports)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'biomarker_results', *
    FROM (SELECT list(COLUMNS(* EXCLUDE (id, unit, lab_status, created_at))::VARCHAR)
          FROM biomarker_results)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, coalesce(len(cells), 0) AS row_count,
       coalesce(len(cells) - list_count(cells), 0) AS null_count,
       coalesce(list_unique(cells), 0)::BIGINT AS distinct_count
FROM gathered
