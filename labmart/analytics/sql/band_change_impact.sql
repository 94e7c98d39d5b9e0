WITH
-- include measurements
, proposals AS (FROM rule_catalog QUALIFY line_no = min(line_no) OVER (PARTITION BY name))
SELECT biomarker,
       CASE WHEN value < coalesce(m.optimal_min, 0) THEN 'BELOW_OPTIMAL'
            WHEN value > coalesce(m.optimal_max, m.optimal_min + 1, 1) THEN 'ABOVE_OPTIMAL'
            ELSE 'OPTIMAL' END AS current_status,
       CASE WHEN value < coalesce(p.optimal_min, 0) THEN 'BELOW_OPTIMAL'
            WHEN value > coalesce(p.optimal_max, p.optimal_min + 1, 1) THEN 'ABOVE_OPTIMAL'
            ELSE 'OPTIMAL' END AS proposed_status,
       count(*) AS measurements, count(DISTINCT patient_id) AS patients
FROM measurements m JOIN proposals p ON p.name = m.biomarker
WHERE value IS NOT NULL
GROUP BY ALL
