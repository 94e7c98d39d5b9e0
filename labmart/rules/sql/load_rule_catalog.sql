WITH
-- include acceptable_lines
, thresholds AS (
    SELECT name, optimal_min, optimal_max, priority, version, is_active, false AS added
    FROM biomarker_thresholds
    UNION ALL
    SELECT name, optimal_min, optimal_max, priority, '1.0', true, true
    FROM acceptable_lines WHERE name NOT IN (SELECT name FROM biomarker_thresholds)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY name)
),
rules AS (
    SELECT biomarker_name AS name, red_flag_low, red_flag_high, urgency, message, validated_at,
           false AS added
    FROM red_flag_thresholds
    UNION ALL
    SELECT name, red_flag_low, red_flag_high, 'HIGH',
           name || ' outside safe limits — medical consultation required.', DATE '2026-01-15', true
    FROM acceptable_lines
    WHERE name NOT IN (SELECT biomarker_name FROM red_flag_thresholds)
      AND (red_flag_low IS NOT NULL OR red_flag_high IS NOT NULL)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY name)
)
SELECT name, optimal_min, optimal_max, priority, version, is_active,
       red_flag_low, red_flag_high, urgency, message, validated_at,
       t.added IS TRUE AS threshold_added, r.added IS TRUE AS rule_added
FROM thresholds t FULL JOIN rules r USING (name)
