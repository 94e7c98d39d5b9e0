WITH
-- include measurements
SELECT grouping(age_band, sex, segment)::INT AS rolled_up, age_band, sex, segment,
       count(*) AS analyses, count(DISTINCT patient_id) AS patients,
       avg(optimality_score)::DOUBLE AS avg_score,
       avg(biological_age)::DOUBLE AS avg_biological_age,
       count(*) FILTER (has_red_flags) / count(*) AS red_flag_rate
FROM analyses
GROUP BY CUBE (age_band, sex, segment)
HAVING count(*) > 0
