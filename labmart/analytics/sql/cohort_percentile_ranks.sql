WITH
-- include measurements
SELECT result_id, biomarker, age_band, sex, value, count(*) OVER cohort AS cohort_size,
       100 * count(*) OVER (cohort ORDER BY value) / cohort_size AS percentile
FROM measurements
WHERE value IS NOT NULL
WINDOW cohort AS (PARTITION BY biomarker, age_band, sex)
