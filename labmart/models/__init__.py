"""Spark ML models trained on historical data."""

from labmart.models.biological_age import biological_age_model
from labmart.models.profiles import patient_profile_clusters
from labmart.models.red_flag_risk import red_flag_risk_model

__all__ = ["biological_age_model", "patient_profile_clusters", "red_flag_risk_model"]
