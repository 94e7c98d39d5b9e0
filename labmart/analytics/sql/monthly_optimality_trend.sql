WITH
-- include measurements
, months AS (
    SELECT category, date_trunc('month', report_date)::DATE AS month, count(*) AS measurements,
           count(*) FILTER (status = 'BELOW_OPTIMAL') AS below_optimal,
           count(*) FILTER (status = 'OPTIMAL') AS optimal,
           count(*) FILTER (status = 'ABOVE_OPTIMAL') AS above_optimal,
           optimal / count(*) AS optimal_share
    FROM measurements GROUP BY 1, 2
)
SELECT m.*, a.optimal_share AS previous_month_share, b.optimal_share AS previous_year_share
FROM months m
LEFT JOIN months a
    ON a.category IS NOT DISTINCT FROM m.category AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months b
    ON b.category IS NOT DISTINCT FROM m.category AND b.month = m.month - INTERVAL 12 MONTHS
