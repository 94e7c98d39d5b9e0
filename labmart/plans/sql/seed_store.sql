WITH
-- include acceptable_lines
,
-- include scored_submissions
, names AS (SELECT name FROM biomarker_thresholds UNION SELECT name FROM acceptable_lines),
growth (table_name, rows_before, rows_added) AS (
    SELECT 'biomarker_thresholds', count(*), (SELECT count(*) FROM names) - count(*)
    FROM biomarker_thresholds
    UNION ALL
    SELECT 'red_flag_thresholds', count(*),
           (SELECT count(DISTINCT name) FROM acceptable_lines
            WHERE (red_flag_low IS NOT NULL OR red_flag_high IS NOT NULL)
              AND name NOT IN (SELECT biomarker_name FROM red_flag_thresholds))
    FROM red_flag_thresholds
    UNION ALL
    SELECT 'recommendations', count(*), if(count(*) = 0, (SELECT count(*) FROM names), 0)
    FROM recommendations
    UNION ALL
    SELECT 'patients', count(*),
           (SELECT count(DISTINCT patient_ref) FROM accepted
            WHERE patient_ref NOT IN (SELECT pseudonym FROM patients))
    FROM patients
    UNION ALL
    SELECT 'analysis_reports', count(*), (SELECT count(*) FROM accepted) FROM analysis_reports
    UNION ALL
    SELECT 'biomarker_results', count(*),
           (SELECT count(*) FROM entries e JOIN accepted USING (submission_id)
            JOIN names n ON n.name = e.biomarker_name)
    FROM biomarker_results
)
SELECT *, rows_before + rows_added AS rows_after FROM growth
