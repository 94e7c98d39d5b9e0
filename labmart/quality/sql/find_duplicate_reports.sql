WITH contents AS (
    SELECT report_id, list((biomarker_name, value) ORDER BY biomarker_name, value) AS content
    FROM biomarker_results GROUP BY report_id
)
SELECT report_id, first_value(id) OVER (alike ORDER BY created_at NULLS LAST, id) AS original_id,
       count(*) OVER alike AS group_size
FROM analysis_reports JOIN contents ON report_id = id
WHERE patient_id IS NOT NULL
WINDOW alike AS (PARTITION BY patient_id, report_date, lab_name, content)
QUALIFY report_id <> original_id
