"""Read-only data quality audits of stored tables."""

from labmart.quality.reports import audit_report_totals, find_duplicate_reports
from labmart.quality.results import audit_result_units, match_unknown_biomarkers
from labmart.quality.store_rules import audit_store_rules

__all__ = [
    "audit_report_totals",
    "audit_result_units",
    "audit_store_rules",
    "find_duplicate_reports",
    "match_unknown_biomarkers",
]
