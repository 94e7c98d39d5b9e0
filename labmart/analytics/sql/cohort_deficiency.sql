WITH
-- include measurements
, cohorts AS (
    SELECT biomarker, age_band, sex, segment, count(*) AS measurements,
           count(DISTINCT patient_id) AS patients,
           count(*) FILTER (status = 'BELOW_OPTIMAL') AS below_optimal,
           count(*) FILTER (is_red_flag) AS red_flags
    FROM measurements GROUP BY ALL
)
SELECT *,
       ((2000 * below_optimal + measurements) // (2 * measurements) * 0.1)::DECIMAL(4, 1)
           AS pct_below_optimal,
       below_optimal / measurements
           / nullif(sum(below_optimal) OVER everyone / sum(measurements) OVER everyone, 0)
           AS relative_rate
FROM cohorts
WINDOW everyone AS (PARTITION BY biomarker)
