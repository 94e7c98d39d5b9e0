WITH
-- include measurements
, figures (metrics, figure) AS (
    SELECT ['oltp_patients_total', 'oltp_patients'], count(*)::DOUBLE FROM patients
    UNION ALL SELECT ['oltp_analyses_total', 'oltp_analyses'], count(*) FROM analysis_reports
    UNION ALL SELECT ['oltp_biomarker_results_total', 'oltp_biomarker_results'], count(*)
              FROM biomarker_results
    UNION ALL SELECT ['oltp_analyses_with_red_flags'], count(*) FILTER (has_red_flags)
              FROM analysis_reports
    UNION ALL SELECT ['redflag_rate'], count(*) FILTER (has_red_flags) / greatest(count(*), 1)
              FROM analysis_reports
    UNION ALL SELECT ['warehouse_fact_rows_total', 'warehouse_fact_analysis_rows'], count(*)
              FROM analyses
    UNION ALL SELECT ['warehouse_fact_measurement_rows'], count(*) FROM measurements
)
SELECT unnest(metrics) AS metric, figure AS value, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ts
FROM figures
