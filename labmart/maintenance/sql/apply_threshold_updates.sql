WITH versions AS (
    SELECT id AS row_id, ['optimal_min', 'optimal_max', 'is_active'] AS set_columns, 0 AS step, *
    FROM biomarker_thresholds
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM change_requests)
    WHERE table_name = 'biomarker_thresholds' AND op = 'update'
)
SELECT row_id AS id, max(name) AS name,
       last(optimal_min ORDER BY step) FILTER (list_contains(set_columns, 'optimal_min'))
           AS optimal_min,
       last(optimal_max ORDER BY step) FILTER (list_contains(set_columns, 'optimal_max'))
           AS optimal_max,
       last(is_active ORDER BY step) FILTER (list_contains(set_columns, 'is_active')) AS is_active,
       max(version) AS version, coalesce(max(changed_at), max(updated_at)) AS updated_at,
       count(change_id) AS updates
FROM versions
WHERE row_id IN (SELECT id FROM biomarker_thresholds)
GROUP BY row_id
