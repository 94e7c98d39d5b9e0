SELECT biomarker_name, lab_name, b.unit, t.unit AS expected_unit, count(*) AS results,
       count(*) FILTER (is_red_flag) AS red_flags, min(value) AS min_value, max(value) AS max_value
FROM biomarker_results b
JOIN biomarker_thresholds t ON t.name = b.biomarker_name
LEFT JOIN analysis_reports r ON r.id = b.report_id
WHERE t.unit IS NOT NULL AND b.unit IS DISTINCT FROM t.unit
GROUP BY ALL
