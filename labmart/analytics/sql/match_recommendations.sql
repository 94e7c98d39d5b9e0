WITH
-- include measurements
, latest AS (
    SELECT id FROM analyses
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY report_date DESC, id DESC) = 1
)
SELECT patient_id, r.id AS recommendation_id, report_id, biomarker, t.priority, r.type,
       r.product_name, count(*) AS matching_results
FROM measurements m
JOIN biomarker_thresholds t ON t.name = m.biomarker
JOIN recommendations r ON r.biomarker_id = t.id AND r.is_active
WHERE report_id IN (FROM latest)
  AND status IN ('BELOW_OPTIMAL', 'ABOVE_OPTIMAL') AND r.condition IN (status, 'BOTH')
GROUP BY ALL
