-- Without biomarker_key, as it is open which biomarker gets which number.
SELECT name, category, unit, optimal_min, optimal_max, priority FROM biomarker_thresholds
