"""Test data quality audits of stored tables using injected errors."""

from labmart.quality import audit_store_rules, find_duplicate_reports
from labmart.quality.store_rules import violations
from tests.support import (
    timestamp_at,
    get_data_dir,
    date_at,
    collect_sorted_rows,
    make_uuid,
)


def test_valid_store_passes_all_rules(spark):
    findings = audit_store_rules(spark, get_data_dir("sf0.001")).collect()
    assert len(findings) == 62
    assert not any(finding.violations for finding in findings)


def test_duplicate_detection_compares_results_as_multisets(spark, folder_of):
    a, b, null_b = ("A", 1), ("B", 2), ("B", None)
    reports = {
        1: (None, [a, a, null_b]),
        2: (timestamp_at(5), [null_b, a, a]),
        3: (timestamp_at(5), [a, null_b, a]),
        4: (timestamp_at(0), [a, null_b, null_b]),
        5: (timestamp_at(0), [a, b]),
        6: (timestamp_at(0), [("A", 2), ("B", 1)]),
    }
    data_dir = folder_of(
        analysis_reports=[
            {
                "id": make_uuid(n),
                "patient_id": make_uuid(0),
                "report_date": date_at(0),
                "created_at": created_at,
            }
            for n, (created_at, _) in reports.items()
        ],
        biomarker_results=[
            dict(
                id=make_uuid(100 * n + position),
                report_id=make_uuid(n),
                biomarker_name=name,
                value=value,
            )
            for n, (_, results) in reports.items()
            for position, (name, value) in enumerate(results)
        ],
    )
    duplicates = collect_sorted_rows(find_duplicate_reports(spark, data_dir))
    assert duplicates == [
        (make_uuid(1), make_uuid(2), 3),
        (make_uuid(3), make_uuid(2), 3),
    ]
