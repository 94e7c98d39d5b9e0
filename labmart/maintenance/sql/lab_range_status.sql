WITH classified AS (
    SELECT biomarker_name, optimality_status,
           CASE WHEN value IS NULL OR lab_ref_min IS NULL AND lab_ref_max IS NULL THEN NULL
                WHEN value < lab_ref_min THEN 'LOW'
                WHEN value > lab_ref_max THEN 'HIGH'
                ELSE 'NORMAL' END AS lab_status
    FROM biomarker_results JOIN biomarker_thresholds ON name = biomarker_name
)
SELECT biomarker_name, lab_status, optimality_status, count(*) AS results,
       count(*) / sum(count(*)) OVER (PARTITION BY biomarker_name) AS share
FROM classified
GROUP BY biomarker_name, lab_status, optimality_status
