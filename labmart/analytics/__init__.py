"""Analytics queries at the population, cohort, lab and patient level."""

from labmart.analytics.biomarkers import (
    approx_distinct_patients,
    approx_value_quantiles,
    band_change_impact,
    monthly_optimality_trend,
)
from labmart.analytics.care import match_recommendations, referral_worklist
from labmart.analytics.cohorts import (
    biological_risk_score,
    cohort_deficiency,
    cohort_percentile_ranks,
    cohort_score_cube,
)
from labmart.analytics.combinations import frequent_deficiency_sets
from labmart.analytics.histories import (
    deficiency_episodes,
    patient_latest_panel,
    red_flag_follow_up,
    status_transitions,
)
from labmart.analytics.intervals import trimmed_reference_intervals
from labmart.analytics.labs import lab_scorecard, lab_value_bias, rolling_red_flag_rate

__all__ = [
    "approx_distinct_patients",
    "approx_value_quantiles",
    "band_change_impact",
    "biological_risk_score",
    "cohort_deficiency",
    "cohort_percentile_ranks",
    "cohort_score_cube",
    "deficiency_episodes",
    "frequent_deficiency_sets",
    "lab_scorecard",
    "lab_value_bias",
    "match_recommendations",
    "monthly_optimality_trend",
    "patient_latest_panel",
    "red_flag_follow_up",
    "referral_worklist",
    "rolling_red_flag_rate",
    "status_transitions",
    "trimmed_reference_intervals",
]
