SELECT DISTINCT to_timestamp((epoch_us(created_at) + 9999999) // 10000000 * 10) AS ts,
       count(*) OVER (ORDER BY ts) AS ingestions,
       (sum(coalesce(red_flag_count, 0)) OVER (ORDER BY ts))::BIGINT AS red_flags
FROM analysis_reports WHERE created_at IS NOT NULL
