WITH
-- include measurements
, valued AS (
    SELECT biomarker, lab_name, value::DECIMAL(15, 5) AS amount,
           CASE WHEN value < optimal_min THEN optimal_min - value
                WHEN value > optimal_max THEN value - optimal_max END::DECIMAL(15, 5) AS gap
    FROM measurements WHERE value IS NOT NULL
),
overall AS (
    SELECT biomarker, median(amount)::DECIMAL(14, 5) AS overall_median FROM valued GROUP BY ALL
)
SELECT biomarker, lab_name, count(*) AS measurements,
       median(amount)::DECIMAL(14, 5) AS lab_median, overall_median,
       (lab_median - overall_median)::DECIMAL(14, 5) AS bias,
       count(gap) AS outside_band, median(gap)::DECIMAL(14, 5) AS median_gap
FROM valued JOIN overall USING (biomarker)
GROUP BY biomarker, lab_name, overall_median
