WITH
-- include measurements
, population AS (
    SELECT biomarker, greatest(6 - coalesce(priority, 3), 1) AS weight,
           count(*) FILTER (status = 'BELOW_OPTIMAL') / count(*) AS usual
    FROM measurements GROUP BY ALL
),
cells AS (
    SELECT {rolled_up: grouping(age_band, sex, segment)::INT, age_band: age_band, sex: sex,
            segment: segment} AS cohort,
           biomarker, count(*) AS measured, count(*) FILTER (status = 'BELOW_OPTIMAL') AS low
    FROM measurements GROUP BY biomarker, CUBE (age_band, sex, segment)
),
shares AS (
    SELECT c.cohort, p.*, measured, low,
           (coalesce(low, 0) + 20 * usual) / (coalesce(measured, 0) + 20) AS share
    FROM (SELECT DISTINCT cohort FROM cells) c
    JOIN population p ON true
    LEFT JOIN cells ON cells.cohort IS NOT DISTINCT FROM c.cohort AND cells.biomarker = p.biomarker
)
SELECT cohort.rolled_up, cohort.age_band, cohort.sex, cohort.segment,
       sum(measured)::BIGINT AS measurements, sum(low)::BIGINT AS below_optimal,
       last(biomarker ORDER BY weight * share, biomarker) FILTER (measured > 0)
           AS leading_biomarker,
       100 * sum(weight * share) / sum(weight) AS risk_score,
       100 * sum(weight * (share - usual)) / sum(weight) AS excess_risk
FROM shares
GROUP BY ALL
