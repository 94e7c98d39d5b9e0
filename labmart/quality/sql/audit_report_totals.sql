WITH recomputed AS (
    SELECT r.id AS report_id, count(b.id) AS total_biomarkers,
           (round_even(10000 * count(*) FILTER (optimality_status = 'OPTIMAL')
                       / greatest(count(b.id), 1), 0)::INT * 0.01)::DECIMAL(5, 2)
               AS optimality_score,
           count(*) FILTER (is_red_flag) AS red_flag_count,
           count(*) FILTER (is_red_flag) > 0 AS has_red_flags
    FROM analysis_reports r LEFT JOIN biomarker_results b ON b.report_id = r.id
    GROUP BY r.id
)
SELECT n.*, concat_ws(',',
    if(n.has_red_flags IS DISTINCT FROM r.has_red_flags, 'has_red_flags', NULL),
    if(n.optimality_score IS DISTINCT FROM r.optimality_score, 'optimality_score', NULL),
    if(n.red_flag_count IS DISTINCT FROM r.red_flag_count, 'red_flag_count', NULL),
    if(n.total_biomarkers IS DISTINCT FROM r.total_biomarkers, 'total_biomarkers', NULL)
) AS differing
FROM recomputed n JOIN analysis_reports r ON r.id = n.report_id
WHERE differing <> ''
