SELECT DISTINCT lab_name, report_date, count(*) OVER recent AS analyses,
       count(*) FILTER (has_red_flags) OVER recent AS flagged,
       flagged / analyses AS red_flag_rate,
       CASE WHEN 10 * flagged >= 6 * analyses THEN 'red'
            WHEN 10 * flagged >= 3 * analyses THEN 'orange'
            ELSE 'green' END AS band
FROM analysis_reports
WINDOW recent AS (PARTITION BY lab_name ORDER BY report_date
                  RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
