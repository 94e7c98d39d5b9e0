SELECT count(*) AS ingestions, coalesce(sum(red_flag_count), 0)::BIGINT AS red_flags,
       count(*) FILTER (has_red_flags) AS flagged_analyses,
       flagged_analyses / greatest(ingestions, 1) AS redflag_rate,
       CASE WHEN redflag_rate >= 0.6 THEN 'red' WHEN redflag_rate >= 0.3 THEN 'orange'
            ELSE 'green' END AS band
FROM analysis_reports
