WITH
-- include acceptable_lines
,
-- include scored_submissions
, thresholds AS (
    SELECT * FROM acceptable_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY name)
)
SELECT name AS biomarker, category, count(*) AS measurements,
       count(*) FILTER (value < coalesce(optimal_min, 0)) AS below_optimal,
       ((2000 * below_optimal + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1)
           AS pct_below_optimal,
       count(DISTINCT patient_ref) AS patients
FROM valid JOIN entries USING (submission_id) JOIN thresholds ON name = biomarker_name
WHERE patient_ref IS NOT NULL
GROUP BY name, category
