"""Test population queries and import checks on small datasets with hand-calculated expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from labmart.queries import QUERIES
from labmart.schemas import ABOVE_OPTIMAL as HIGH
from labmart.schemas import BELOW_OPTIMAL as LOW
from labmart.schemas import OPTIMAL
from tests.support import date_at, collect_sorted_rows, make_uuid, write_tables

ANN, BOB = make_uuid(1), make_uuid(2)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def end_of_day(number: int) -> datetime:
    return datetime.combine(date_at(number), datetime.max.time(), UTC)


def make_result_rows(*rows: tuple) -> list[dict]:
    """Build biomarker result rows, deriving report_id from the result ID (131 belongs to report 13)."""
    columns = "id report_id biomarker_name value optimality_status is_red_flag unit"
    return table(
        columns,
        *(
            (make_uuid(number), make_uuid(number // 10), *rest)
            for number, *rest in rows
        ),
    )


# Ann has reports on days 0, 29, 30 and 396, and Bob on day 0. Report 16 has a null patient_id.
CLINIC_TABLES = {
    "patients": table(
        "id pseudonym age sex segment", (ANN, "ann", 39, "F", "s"), (BOB, "bob")
    ),
    "biomarker_thresholds": table(
        "id name unit category optimal_min optimal_max priority is_active",
        (make_uuid(3), "Iron", "mg", "metals", 10, 20, 1, False),
    ),
    "red_flag_thresholds": table(
        "id biomarker_name urgency message validated_by is_active",
        (make_uuid(4), "Iron", "MEDIUM", "see a doctor", "board", True),
        (make_uuid(5), "Zinc", "URGENT", "go now", None, False),
    ),
    "recommendations": table(
        "id biomarker_id type condition is_active",
        (make_uuid(6), make_uuid(3), "diet", "BOTH", True),
        (make_uuid(7), make_uuid(3), "cure", LOW, True),
        (make_uuid(8), make_uuid(3), "cure", HIGH, None),
        (make_uuid(9), make_uuid(3), "cure", None, True),
    ),
    "rule_catalog": table("line_no name optimal_min", (2, "Iron", 0), (1, "Iron", 5)),
    "analysis_reports": table(
        "id patient_id lab_name report_date has_red_flags optimality_score created_at",
        (make_uuid(11), ANN, "North", date_at(0), True, 10, end_of_day(-1)),
        (make_uuid(12), ANN, "North", date_at(29), None, 30, end_of_day(33)),
        (make_uuid(13), ANN, "North", date_at(30), False, None, None),
        (make_uuid(14), ANN, "North", date_at(396), False, 80, None),
        (make_uuid(15), BOB, None, date_at(0), True, None, end_of_day(2)),
        (make_uuid(16), None, None, date_at(0), True, 0, end_of_day(9)),
    ),
    "biomarker_results": make_result_rows(
        (111, "Iron", 4, LOW, True, "mg"),
        (121, "Iron", None, LOW, True, "MG"),
        (131, "Iron", 6, LOW, None, "MG"),
        (132, "Iron", 10, OPTIMAL, False, "mg"),
        (141, "Iron", 25, HIGH, True, "mg"),
        (151, "Iron", 5, LOW, False, None),
        (152, "Iron", 5, LOW, False, "mg"),
        (153, "iron", 5, LOW, False, "g"),
        (161, "Iron", 1, LOW, True, "mg"),
        (162, "Zinc", 2, LOW, True, "g"),
        (163, "Zinc", 3, LOW, True, "g"),
    ),
}

ANN_TOTALS = (4, 1, 40, None, 0.25)
BOB_TOTALS = (1, 1, None, None, 1)

EXPECTED_OUTPUTS = {
    "red_flag_follow_up": [
        (make_uuid(111), ANN, "Iron", date_at(0), make_uuid(131), 6, 30, False),
        (make_uuid(121), ANN, "Iron", date_at(29), make_uuid(131), 6, 1, False),
        (make_uuid(141), ANN, "Iron", date_at(396), None, None, None, None),
    ],
    "patient_latest_panel": [
        (ANN, "Iron", 3, date_at(396), 25, HIGH, date_at(30), 10, 15),
        (BOB, "Iron", 1, date_at(0), 5, LOW, None, None, None),
    ],
    "status_transitions": [
        ("Iron", LOW, LOW, 1, 1, 0.5, 29),
        ("Iron", LOW, OPTIMAL, 1, 1, 0.5, 1),
        ("Iron", OPTIMAL, HIGH, 1, 1, 1, 366),
    ],
    "deficiency_episodes": [(ANN, "Iron", date_at(0), date_at(29), 2, date_at(30))],
    "lab_scorecard": [
        ("North", 2025, 1, 3, 1, 0.75, 20, None, 1 / 3, 1.5),
        ("North", 2026, 1, 1, 1, 1, 80, None, 0, None),
        (None, 2025, 1, 1, 1, 0.25, None, None, 1, 2),
    ],
    "lab_value_bias": [
        ("Iron", "North", 4, 8, 5.5, 2.5, 3, 5),
        ("Iron", None, 2, 5, 5.5, -0.5, 2, 5),
    ],
    "rolling_red_flag_rate": [
        ("North", date_at(0), 1, 1, 1, "red"),
        ("North", date_at(29), 2, 1, 0.5, "orange"),
        ("North", date_at(30), 2, 0, 0, "green"),
        ("North", date_at(396), 1, 0, 0, "green"),
        (None, date_at(0), 2, 2, 1, "red"),
    ],
    "match_recommendations": [
        (ANN, make_uuid(6), make_uuid(14), "Iron", 1, "diet", None, 1),
        (BOB, make_uuid(6), make_uuid(15), "Iron", 1, "diet", None, 2),
        (BOB, make_uuid(7), make_uuid(15), "Iron", 1, "cure", None, 2),
    ],
    "referral_worklist": [
        (
            make_uuid(11),
            date_at(0),
            "ann",
            1,
            "Iron",
            4,
            "MEDIUM",
            "see a doctor",
            "board",
        ),
        (
            make_uuid(12),
            date_at(29),
            "ann",
            1,
            "Iron",
            None,
            "MEDIUM",
            "see a doctor",
            "board",
        ),
        (
            make_uuid(14),
            date_at(396),
            "ann",
            1,
            "Iron",
            25,
            "MEDIUM",
            "see a doctor",
            "board",
        ),
        (make_uuid(16), date_at(0), None, 3, "Zinc", 2, "URGENT", "go now", None),
    ],
    "cohort_deficiency": [
        ("Iron", "30-39", "F", "s", 5, 1, 3, 3, 60, 0.84),
        ("Iron", "unknown", None, None, 2, 1, 2, 0, 100, 1.4),
    ],
    "cohort_score_cube": [
        (0, "30-39", "F", "s", *ANN_TOTALS),
        (0, "unknown", None, None, *BOB_TOTALS),
        (1, "30-39", "F", None, *ANN_TOTALS),
        (1, "unknown", None, None, *BOB_TOTALS),
        (2, "30-39", None, "s", *ANN_TOTALS),
        (2, "unknown", None, None, *BOB_TOTALS),
        (3, "30-39", None, None, *ANN_TOTALS),
        (3, "unknown", None, None, *BOB_TOTALS),
        (4, None, "F", "s", *ANN_TOTALS),
        (4, None, None, None, *BOB_TOTALS),
        (5, None, "F", None, *ANN_TOTALS),
        (5, None, None, None, *BOB_TOTALS),
        (6, None, None, "s", *ANN_TOTALS),
        (6, None, None, None, *BOB_TOTALS),
        (7, None, None, None, 5, 2, 40, None, 0.4),
    ],
    "cohort_percentile_ranks": [
        (make_uuid(111), "Iron", "30-39", "F", 4, 4, 25),
        (make_uuid(131), "Iron", "30-39", "F", 6, 4, 50),
        (make_uuid(132), "Iron", "30-39", "F", 10, 4, 75),
        (make_uuid(141), "Iron", "30-39", "F", 25, 4, 100),
        (make_uuid(151), "Iron", "unknown", None, 5, 2, 100),
        (make_uuid(152), "Iron", "unknown", None, 5, 2, 100),
    ],
    "band_change_impact": [
        ("Iron", HIGH, HIGH, 1, 1),
        ("Iron", LOW, LOW, 1, 1),
        ("Iron", LOW, OPTIMAL, 3, 2),
        ("Iron", OPTIMAL, HIGH, 1, 1),
    ],
    "audit_result_units": [
        ("Iron", "North", "MG", "mg", 2, 1, 6, 6),
        ("Iron", None, None, "mg", 1, 0, 5, 5),
    ],
    "small_cohort_audit": [
        ("30-39", "F", "s", "North", 1, 4, 1),
        ("unknown", None, None, None, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def clinic(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("clinic"), **CLINIC_TABLES)


def assert_job_output(spark, name: str, data_dir: str, expected: list[tuple]) -> None:
    rows = collect_sorted_rows(QUERIES[name](spark, data_dir))
    actual = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_population_query_returns_expected_rows(spark, clinic, name):
    assert_job_output(spark, name, clinic, EXPECTED_OUTPUTS[name])


def test_monthly_trend_lags_by_one_and_twelve_calendar_months(spark, folder_of):
    report_dates = [date(2024, 12, 31), date(2025, 1, 1), date(2026, 1, 31)]
    data_dir = folder_of(
        patients=CLINIC_TABLES["patients"],
        biomarker_thresholds=table("id name", (make_uuid(3), "Iron")),
        analysis_reports=table(
            "id patient_id report_date",
            *((make_uuid(11 + n), ANN, d) for n, d in enumerate(report_dates)),
        ),
        biomarker_results=make_result_rows(
            (111, "Iron", 1, OPTIMAL),
            (121, "Iron", 1, OPTIMAL),
            (122, "Iron"),
            (131, "Iron", 1, HIGH),
        ),
    )
    expected = [
        (None, date(2024, 12, 1), 1, 0, 1, 0, 1, None, None),
        (None, date(2025, 1, 1), 2, 0, 1, 0, 0.5, 1, None),
        (None, date(2026, 1, 1), 1, 0, 0, 1, 0, None, 0.5),
    ]
    assert_job_output(spark, "monthly_optimality_trend", data_dir, expected)


def test_count_of_five_meets_min_support_and_min_cohort_size(spark, folder_of):
    # Ten patients have one report each. A and B are both below optimal in five reports, A and C in four.
    low_markers = ["ABC"] * 4 + ["AAB", "A"] + [""] * 4
    labs = ["five"] * 5 + ["four"] * 4 + ["one"]
    data_dir = folder_of(
        patients=table("id pseudonym", *((make_uuid(n), str(n)) for n in range(10))),
        biomarker_thresholds=table(
            "id name", *((make_uuid(n), name) for n, name in enumerate("ABC"))
        ),
        analysis_reports=table(
            "id patient_id lab_name report_date",
            *(
                (make_uuid(10 + n), make_uuid(n), lab, date_at(0))
                for n, lab in enumerate(labs)
            ),
        ),
        biomarker_results=make_result_rows(
            *((109 + 10 * n, "C", 1, OPTIMAL) for n in range(10)),
            *(
                (100 + 10 * n + k, x, 1, LOW)
                for n in range(10)
                for k, x in enumerate(low_markers[n])
            ),
        ),
    )
    assert_job_output(
        spark, "frequent_deficiency_sets", data_dir, [("A + B", 2, 5, 0.5, 1 / 0.6)]
    )
    expected_cohorts = [
        ("unknown", None, None, "four", 4, 4, 0),
        ("unknown", None, None, "one", 1, 1, 0),
    ]
    assert_job_output(spark, "small_cohort_audit", data_dir, expected_cohorts)


# Synthetic import records with deliberate validation errors.
IMPORT_RECORDS = [
    ("patients", '{"pseudonym": "ann", "age": "120", "sex": "m"}'),
    ("patients", f'{{"id": "{make_uuid(50)}", "pseudonym": null, "age": "32768"}}'),
    ("patients", '{"id": null, "Pseudonym": "x", "age": " 7"}'),
    (
        "analysis_reports",
        f'{{"patient_id": "{make_uuid(50)}", "report_date": "2025-02-29"}}',
    ),
    (
        "analysis_reports",
        '{"id": "7", "patient_id": "nobody", "report_date": "2024-02-29"}',
    ),
    (
        "analysis_reports",
        '{"id": "7", "report_date": "2024-01-01", "biological_age": "999.995"}',
    ),
    ("patients", '{"pseudonym": "ann", "age": "-1"},"x":1'),
    ("patients", '{"pseudonym": "ann", "age": "-1"},"end":true} junk'),
    ("patients", 'null,"fields":{"pseudonym": "ann", "age": "-1"}'),
    ("patients", '{"pseudonym": "ann", "age": "-1"},{"end": "x"}] junk'),
    ("patients", '[{"pseudonym": "ann", "age": "-1"}]'),
    ("Patients", '{"pseudonym": "ann", "age": "-1"}'),
]

EXPECTED_FINDINGS = {
    "check_import_types": [
        (1, "patients", "age", "overflow", "32768"),
        (2, "patients", "age", "malformed", " 7"),
        (3, "analysis_reports", "report_date", "malformed", "2025-02-29"),
        (4, "analysis_reports", "id", "malformed", "7"),
        (4, "analysis_reports", "patient_id", "malformed", "nobody"),
        (5, "analysis_reports", "biological_age", "overflow", "999.995"),
        (5, "analysis_reports", "id", "malformed", "7"),
    ],
    "check_required_values": [
        (1, "patients", "pseudonym", "explicit_null"),
        (2, "patients", "id", "explicit_null"),
        (2, "patients", "pseudonym", "omitted"),
    ],
    "check_allowed_values": [
        (0, "patients", "sex", "list", "m"),
        (1, "patients", "age", "range", "32768"),
    ],
    "check_unique_keys": [
        ("analysis_reports", "id", "7", 0, 2, 4),
        ("patients", "pseudonym", "ann", 1, 1, 0),
    ],
    "check_foreign_keys": [
        ("analysis_reports", "patient_id", "nobody", 0, 1),
        ("biomarker_results", "report_id", make_uuid(99), 2, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FINDINGS)
def test_import_check_reports_expected_findings(spark, folder_of, name):
    data_dir = folder_of(
        patients=CLINIC_TABLES["patients"],
        biomarker_results=make_result_rows((991, "Iron"), (992, "Iron")),
        import_rows=table(
            "line_id received_at table_name body",
            *(
                (line_id, end_of_day(0), *record)
                for line_id, record in enumerate(IMPORT_RECORDS)
            ),
        ),
    )
    assert_job_output(spark, name, data_dir, EXPECTED_FINDINGS[name])
