-- The analyses of known patients, and those of their results that name a threshold.
people AS (
    SELECT *, coalesce((age // 10 * 10) || '-' || (age // 10 * 10 + 9), 'unknown') AS age_band
    FROM patients
),
analyses AS (
    SELECT r.*, p.age_band, p.sex, p.segment
    FROM analysis_reports r JOIN people p ON p.id = r.patient_id
),
measurements AS (
    SELECT b.id AS result_id, b.report_id, b.value, b.optimality_status AS status, b.is_red_flag,
           t.name AS biomarker, t.category, t.priority, t.optimal_min, t.optimal_max,
           a.patient_id, a.report_date, a.lab_name, a.age_band, a.sex, a.segment
    FROM biomarker_results b
    JOIN analyses a ON a.id = b.report_id
    JOIN biomarker_thresholds t ON t.name = b.biomarker_name
)
