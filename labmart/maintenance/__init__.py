"""Table maintenance jobs: updates, deletions, retention and rescoring."""

from labmart.maintenance.deletions import erase_patients, retire_thresholds
from labmart.maintenance.rescoring import lab_range_status, rescore_stored_results
from labmart.maintenance.retention import expire_raw_submissions
from labmart.maintenance.updates import apply_patient_updates, apply_threshold_updates

__all__ = [
    "apply_patient_updates",
    "apply_threshold_updates",
    "erase_patients",
    "expire_raw_submissions",
    "lab_range_status",
    "rescore_stored_results",
    "retire_thresholds",
]
