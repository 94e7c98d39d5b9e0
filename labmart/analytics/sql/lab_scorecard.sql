WITH
-- include measurements
SELECT lab_name, year(report_date)::INT AS year, quarter(report_date)::INT AS quarter,
       count(*) AS analyses, count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY year, quarter) AS volume_share,
       avg(optimality_score)::DOUBLE AS avg_score,
       avg(extraction_confidence)::DOUBLE AS avg_confidence,
       count(*) FILTER (has_red_flags) / count(*) AS red_flag_rate,
       median((created_at AT TIME ZONE 'UTC')::DATE - report_date)::DOUBLE AS median_delay_days
FROM analyses
GROUP BY 1, 2, 3
