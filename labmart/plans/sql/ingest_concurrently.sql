WITH
-- include scored_submissions
, everyone AS (
    SELECT pseudonym, false AS is_new FROM patients
    UNION ALL
    SELECT DISTINCT patient_ref, true FROM accepted
    WHERE patient_ref IS NOT NULL AND patient_ref NOT IN (SELECT pseudonym FROM patients)
),
all_reports AS (
    SELECT pseudonym, (SELECT count(*) FROM biomarker_results WHERE report_id = r.id) AS results
    FROM analysis_reports r JOIN patients p ON p.id = r.patient_id
    UNION ALL
    SELECT patient_ref, totals.results FROM accepted JOIN totals USING (submission_id)
)
SELECT pseudonym, is_new, count(results) AS reports, coalesce(sum(results), 0)::BIGINT AS results
FROM everyone LEFT JOIN all_reports USING (pseudonym)
GROUP BY pseudonym, is_new
