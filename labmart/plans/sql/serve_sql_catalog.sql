WITH
-- include scored_submissions
,
-- include ingested_then_erased
, loaded_analyses AS (
    SELECT id FROM analysis_reports WHERE patient_id IN (SELECT id FROM patients)
),
counted (stages, objects, total) AS (
    SELECT ['loaded'], ['patients'], count(*) FROM patients
    UNION ALL SELECT ['loaded'], ['analysis_reports'], count(*) FROM analysis_reports
    UNION ALL SELECT ['loaded'], ['biomarker_results'], count(*) FROM biomarker_results
    UNION ALL SELECT ['loaded', 'ingested'], ['fact_analysis'], count(*) FROM loaded_analyses
    UNION ALL
    SELECT ['loaded', 'ingested'], ['fact_biomarker_measurement', 'vw_deficiency_frequency'],
           count(*)
    FROM biomarker_results
    WHERE report_id IN (FROM loaded_analyses)
      AND biomarker_name IN (SELECT name FROM biomarker_thresholds)
    UNION ALL SELECT ['ingested'], ['patients'], count(*) FROM all_patients
    UNION ALL SELECT ['ingested'], ['analysis_reports'], count(*) FROM all_reports
    UNION ALL SELECT ['ingested'], ['biomarker_results'], count(*) FROM all_results
    UNION ALL SELECT ['erased', 'purged'], ['patients'], count(*) FROM all_patients WHERE NOT erased
    UNION ALL SELECT ['erased', 'purged'], ['analysis_reports'], count(*) FROM reports
    UNION ALL SELECT ['erased', 'purged'], ['biomarker_results'], count(*) FROM kept_results
    UNION ALL SELECT ['erased', 'purged'], ['fact_analysis'], count(*) FROM reports WHERE has_patient
    UNION ALL
    SELECT ['erased', 'purged'], ['fact_biomarker_measurement', 'vw_deficiency_frequency'], count(*)
    FROM kept_results
    WHERE has_patient AND biomarker_name IN (SELECT name FROM biomarker_thresholds)
)
SELECT stage, object_name, total
FROM counted, unnest(stages) AS s (stage), unnest(objects) AS o (object_name)
