WITH
-- include measurements
, thresholds AS (
    SELECT name,
           id IN (SELECT row_id FROM change_requests
                  WHERE table_name = 'biomarker_thresholds' AND op = 'delete') AS deleted,
           (SELECT count(*) FROM recommendations WHERE biomarker_id = t.id) AS advice
    FROM biomarker_thresholds t
)
SELECT name, deleted, if(deleted, advice, 0) AS recommendations_removed,
       if(deleted, 0, advice) AS recommendations_left,
       name IN (SELECT biomarker_name FROM red_flag_thresholds) AS has_red_flag_rule,
       (SELECT count(*) FROM biomarker_results WHERE biomarker_name = name) AS results_left,
       (SELECT count(*) FROM measurements WHERE biomarker = name AND deleted) AS facts_lost
FROM thresholds
