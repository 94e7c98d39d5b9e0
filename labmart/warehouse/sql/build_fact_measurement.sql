-- Without measurement_key, as it is open which row gets which number.
WITH
-- include measurements
SELECT report_id AS analysis_uuid, strftime(report_date, '%Y%m%d')::INT AS date_key,
       patient_id AS patient_uuid, biomarker, lab_name, value,
       try_cast(CASE WHEN value < optimal_min THEN optimal_min - value
                     WHEN value > optimal_max THEN value - optimal_max
                     ELSE 0 END AS DECIMAL(12, 4)) AS optimality_gap,
       (status IS NOT DISTINCT FROM 'BELOW_OPTIMAL')::SMALLINT AS is_below_optimal,
       (status IS NOT DISTINCT FROM 'ABOVE_OPTIMAL')::SMALLINT AS is_above_optimal,
       (status IS NOT DISTINCT FROM 'OPTIMAL')::SMALLINT AS is_optimal,
       (is_red_flag IS TRUE)::SMALLINT AS is_red_flag
FROM measurements
