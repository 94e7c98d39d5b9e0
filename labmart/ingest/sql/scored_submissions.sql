-- Distinct submissions, those the store takes, and their entries scored by the active rules.
submitted AS (SELECT DISTINCT * FROM submissions),
valid AS (
    SELECT * FROM submitted
    WHERE report_date IS NOT NULL
      AND (age NOT BETWEEN 0 AND 120 OR sex NOT IN ('M', 'F') OR length(patient_ref) > 40
           OR length(segment) > 40 OR length(lab_name) > 100) IS NOT TRUE
),
accepted AS (SELECT * FROM valid WHERE submission_id NOT IN (SELECT id FROM analysis_reports)),
entries AS (
    SELECT submission_id, received_at, generate_subscripts(results, 1)::INT AS position,
           unnest(results, recursive := true)
    FROM submitted
),
scored AS (
    SELECT e.*, t.unit,
           CASE WHEN value IS NULL THEN NULL
                WHEN value < coalesce(optimal_min, 0) THEN 'BELOW_OPTIMAL'
                WHEN value > coalesce(optimal_max, optimal_min + 1, 1) THEN 'ABOVE_OPTIMAL'
                ELSE 'OPTIMAL' END AS optimality_status,
           (value < red_flag_low OR value > red_flag_high) IS TRUE AS is_red_flag
    FROM entries e
    JOIN biomarker_thresholds t ON t.name = e.biomarker_name AND t.is_active
    LEFT JOIN red_flag_thresholds f ON f.biomarker_name = t.name
),
totals AS (
    SELECT submission_id, count(position) AS results, count(*) FILTER (is_red_flag) AS flagged,
           count(*) FILTER (optimality_status = 'OPTIMAL') AS optimal,
           (round_even(10000 * optimal / greatest(count(position), 1), 0)::INT * 0.01)
               ::DECIMAL(5, 2) AS score
    FROM accepted LEFT JOIN scored USING (submission_id)
    GROUP BY submission_id
)
