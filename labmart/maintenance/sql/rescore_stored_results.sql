SELECT b.id AS result_id, report_id, b.biomarker_name, value, optimality_status AS old_status,
       CASE WHEN value IS NULL THEN NULL
            WHEN value < coalesce(optimal_min, 0) THEN 'BELOW_OPTIMAL'
            WHEN value > coalesce(optimal_max, optimal_min + 1, 1) THEN 'ABOVE_OPTIMAL'
            ELSE 'OPTIMAL' END AS new_status,
       is_red_flag AS old_red_flag,
       (value < red_flag_low OR value > red_flag_high) IS TRUE AS new_red_flag
FROM biomarker_results b
JOIN biomarker_thresholds t ON t.name = b.biomarker_name AND t.is_active
LEFT JOIN red_flag_thresholds f ON f.biomarker_name = t.name
WHERE old_status IS DISTINCT FROM new_status OR old_red_flag IS DISTINCT FROM new_red_flag
