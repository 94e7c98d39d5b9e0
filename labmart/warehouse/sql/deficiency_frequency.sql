WITH
-- include measurements
SELECT biomarker, category, count(*) AS measurements,
       count(*) FILTER (status = 'BELOW_OPTIMAL') AS below_optimal,
       ((2000 * below_optimal + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1)
           AS pct_below_optimal,
       count(*) FILTER (is_red_flag) AS red_flags,
       rank() OVER (ORDER BY pct_below_optimal DESC)::INT AS position
FROM measurements
GROUP BY biomarker, category
