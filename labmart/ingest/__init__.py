"""Ingest raw submissions into the patients, reports and results tables."""

from labmart.ingest.analyses import ingest_submissions, score_submitted_results
from labmart.ingest.documents import extract_report_documents
from labmart.ingest.patients import register_patients
from labmart.ingest.screening import quarantine_submissions

__all__ = [
    "extract_report_documents",
    "ingest_submissions",
    "quarantine_submissions",
    "register_patients",
    "score_submitted_results",
]
