WITH
-- include scored_submissions
SELECT biomarker_name AS biomarker, (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
       count(*) AS measurements,
       count(*) FILTER (optimality_status = 'BELOW_OPTIMAL') AS below_optimal,
       ((2000 * below_optimal + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1)
           AS pct_below_optimal,
       count(*) FILTER (is_red_flag) AS red_flags
FROM scored
GROUP BY 1, 2
