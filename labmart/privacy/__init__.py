"""Pseudonymization, re-identification risk audits and sampling for spot checks."""

from labmart.privacy.disclosure import small_cohort_audit
from labmart.privacy.pseudonyms import pseudonymize_patients
from labmart.privacy.sampling import random_patient_sample

__all__ = ["pseudonymize_patients", "random_patient_sample", "small_cohort_audit"]
