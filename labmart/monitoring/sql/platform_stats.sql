SELECT (SELECT count(*) FROM patients) AS patients, count(*) AS analyses,
       (SELECT count(*) FROM biomarker_results) AS biomarker_results,
       count(*) FILTER (patient_id IN (SELECT id FROM patients)) AS warehouse_facts
FROM analysis_reports
