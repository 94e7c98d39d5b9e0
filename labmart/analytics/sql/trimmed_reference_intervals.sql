WITH RECURSIVE listed AS (
    SELECT name AS biomarker, value
    FROM biomarker_results JOIN biomarker_thresholds ON name = biomarker_name
    WHERE value IS NOT NULL
),
trimmed AS (
    SELECT biomarker, count(*) AS total_values, count(*) AS kept_values, 0 AS rounds,
           avg(value)::DOUBLE AS kept_mean, stddev_samp(value) AS kept_stddev,
           min(value) AS interval_low, max(value) AS interval_high
    FROM listed GROUP BY biomarker
    UNION ALL
    SELECT biomarker, total_values, count(*), rounds + 1, avg(value)::DOUBLE, stddev_samp(value),
           min(value), max(value)
    FROM trimmed JOIN listed USING (biomarker)
    WHERE value BETWEEN interval_low AND interval_high AND abs(value - kept_mean) <= 3 * kept_stddev
    GROUP BY biomarker, total_values, kept_values, rounds
    HAVING count(*) < kept_values
)
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY biomarker)
