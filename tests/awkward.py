"""Generate small test tables with a high density of edge cases.

Values are sampled from short lists of edge cases to cover most combinations of nulls, ties,
boundary values, duplicates, orphans and hot keys. All data, including corrupted text, is synthetic.
"""

import json
from collections.abc import Iterator
from datetime import date
from math import inf, nan
from random import Random

from labmart.schemas import OPERATIONAL_TABLES, Field
from tests.support import timestamp_at, date_at, make_uuid

BIOMARKER_NAMES = [
    "Alpha",
    "Beta",
    "β-Gamma",
    "Delta 3",
    "Eps.ilon",
    "Ze",
    "alpha",
    "🩸 Eta",
]
MISSPELT_NAMES = [
    "ALPHA ",
    " Bta",
    "b-Gamma",
    "Delta",
    "",
    "Z",
    "🩸Et",
    "Omega",
    "x" * 250,
]
BANDS = [
    (1, 3),
    (None, 3),
    (2, None),
    (None, None),
    (3, 1),
    (2, 2),
    (-2, 2),
    (1.5, 2.5),
]
VALUES = [
    None,
    -99999999,
    -1,
    0,
    1,
    1,
    1.0001,
    1.5,
    2,
    2,
    2.5,
    3,
    3,
    4,
    5,
    99999999.9999,
]
STATUSES = [*["BELOW_OPTIMAL"] * 5, *["OPTIMAL"] * 2, "ABOVE_OPTIMAL", "optimal", None]
LABS = ["North", "North", "North", "north", "North ", "Sudé", "Sudé", "", None]
SEGMENTS = ["athlete", "Athlete", "", "🏃" * 40, None]
PATIENT_REFS = ["anon_0", "anon_1", "anon_1 ", "new", "", "p" * 40, "p" * 41, None]
AGES = [0, 9, 30, 39, 40, 120, None]
DATES = [
    *(date_at(n) for n in (-366, -2, 0, 1, 29, 30, 31, 60, 273, 300, 365)),
    date(2021, 1, 3),
]
TIMES = [
    None,
    *(
        timestamp_at(s)
        for s in (-9e6, -5e6, -4e6, -864_000, -10, -0.000001, 0, 0.000001, 10)
    ),
]
FLAGS = [True, False, False, None]
PATHS = [
    "/",
    "/ingest",
    "/ingest",
    "/ingest",
    "/stats",
    "/ingest/",
    "/INGEST",
    "other",
    "",
    None,
]
DURATIONS = [
    None,
    nan,
    inf,
    -1.0,
    0.0,
    0.005,
    0.0051,
    0.07,
    0.25,
    0.3,
    0.3,
    1.0,
    10.0,
    11.0,
]

EDGE_CASE_STRINGS = {
    "uuid": [
        "",
        " " + make_uuid(1),
        make_uuid(1) + "\n",
        make_uuid(10).replace("0", "A"),
    ],
    "smallint": [
        "+007",
        "-0",
        "121",
        "32767",
        "32768",
        "-32769",
        "9" * 30,
        "1.0",
        " 1",
        "",
        "٣",
    ],
    "decimal": [
        "2.00025",
        "-2.00025",
        "999.995",
        "9.9995",
        "99999999.99995",
        "1e2",
        "1,5",
        ".5",
    ],
    "boolean": ["TRUE", "1", ""],
    "date": ["2025-02-29", "2024-02-29", "2025-1-1", "2025-13-01", "2025-01-01 "],
    "timestamp": [
        "2025-01-01T24:00:00Z",
        "2025-02-30T00:00:00Z",
        "2025-01-01 00:00:00",
    ],
    "string": ["", " M", "m", "high", "🏃" * 40, "🏃" * 41, "x" * 201],
}
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[1, 2]",
    '[{"id": null}]',
    '{"id": "',
    "{} x",
    "{'age': '3'}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def sample_row(**choices: list) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = [
            *rows,
            *rng.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 3),
        ]
        return rng.sample(all_rows, len(all_rows))

    def add_hot_key(ids: list[str]) -> list[str]:
        return [*ids, *[ids[0]] * (len(ids) // 2)]

    threshold_ids = [make_uuid(100 + n) for n in range(len(BIOMARKER_NAMES))]
    patient_ids = [make_uuid(1_000 + n) for n in range(16)]
    report_ids = [make_uuid(2_000 + n) for n in range(120)]
    unknown_id = make_uuid(9_999)
    bounds = [None, None, 0, 1, 3, 4]
    result_choices = {
        "biomarker_name": [*BIOMARKER_NAMES, "Omega", None],
        "value": VALUES,
    }

    reports = [
        sample_row(
            id=[report_id],
            patient_id=[*add_hot_key(patient_ids[:-1]), unknown_id, None],
            lab_name=LABS,
            report_date=DATES,
            total_biomarkers=[None, 0, 4, 5],
            optimality_score=[None, 0, 20, 25],
            biological_age=[None, 30.5, 44],
            has_red_flags=FLAGS,
            red_flag_count=[None, 0, 1, 2],
            extraction_confidence=[None, 0.5, 0.999],
            created_at=TIMES,
        )
        for report_id in report_ids
    ]
    results = [
        sample_row(
            report_id=[*add_hot_key(report_ids[:-5]), unknown_id],
            biomarker_name=[
                *BIOMARKER_NAMES * 5,
                *BIOMARKER_NAMES[:3] * 10,
                *MISSPELT_NAMES,
            ],
            value=VALUES,
            unit=["g/L", "g/L", "G/L", None],
            optimality_status=STATUSES,
            is_red_flag=FLAGS,
            created_at=TIMES,
        )
        for _ in range(900)
    ]
    for i, original in enumerate(rng.choices(reports[1:9], k=14)):
        duplicate_id = make_uuid(3_000 + i)
        reports.append(original | sample_row(id=[duplicate_id], created_at=TIMES))
        copied_results = [
            row | {"report_id": duplicate_id}
            for row in results
            if row["report_id"] == original["id"]
        ]
        results += copied_results + copied_results[: rng.choice([0, 0, 1])]
    rng.shuffle(results)

    return {
        "biomarker_thresholds": [
            {
                "id": row_id,
                "name": name,
                "optimal_min": low,
                "optimal_max": high,
                "version": "2",
            }
            | sample_row(
                unit=["g/L", "g/L", None],
                category=["Core", "Trace", None],
                lab_ref_min=bounds,
                lab_ref_max=bounds,
                priority=[1, 5, None],
                is_active=[*[True] * 5, False, None],
                updated_at=TIMES,
            )
            for row_id, name, (low, high) in zip(threshold_ids, BIOMARKER_NAMES, BANDS)
        ],
        "red_flag_thresholds": [
            {
                "id": make_uuid(200 + n),
                "biomarker_name": name,
                "message": f"See to {name}",
            }
            | sample_row(
                red_flag_low=bounds,
                red_flag_high=bounds,
                urgency=["URGENT", "HIGH", "MEDIUM", "low"],
                is_active=FLAGS,
            )
            for n, name in enumerate([*BIOMARKER_NAMES[1:6], "Omega"])
        ],
        "recommendations": [
            {"id": make_uuid(300 + n), "description": "Rest", "type": "diet"}
            | sample_row(
                biomarker_id=[*threshold_ids[:6], unknown_id],
                condition=["BELOW_OPTIMAL", "ABOVE_OPTIMAL", "BOTH", "OPTIMAL", None],
                product_name=["Tea", None],
                is_active=[True, *FLAGS],
            )
            for n in range(40)
        ],
        "patients": [
            {"id": row_id, "pseudonym": f"anon_{n}"}
            | sample_row(
                age=AGES, sex=["M", "F", None], segment=SEGMENTS, updated_at=TIMES
            )
            for n, row_id in enumerate(patient_ids)
        ],
        "analysis_reports": reports,
        "biomarker_results": [
            row | {"id": make_uuid(10_000 + n)} for n, row in enumerate(results)
        ],
        "rule_catalog": [
            sample_row(
                line_no=[line_no],
                name=[*BIOMARKER_NAMES, "Omega", "100% New", "New", "n" * 201, None],
                unit=["g/L", "g/L", None, "u" * 51],
                category=["Core", "c" * 100, "c" * 101, None],
                optimal_min=bounds,
                optimal_max=bounds,
                priority=[0, 1, 3, 5, 6, None, None],
                red_flag_low=bounds,
                red_flag_high=[None, None, 4],
            )
            for line_no in rng.sample(range(60), 60)
        ],
        "submissions": add_duplicates(
            [
                sample_row(
                    submission_id=[submission_id],
                    received_at=[
                        timestamp_at(s)
                        for s in (0, 86_399.999999, 86_400, 86_400.000001, 172_800)
                    ],
                    patient_ref=PATIENT_REFS,
                    age=[*AGES * 3, -1, 121],
                    sex=[*["M", "F", None] * 5, "m", ""],
                    segment=[*SEGMENTS * 3, "🏃" * 41],
                    lab_name=[*LABS, "l" * 100, "l" * 101],
                    report_date=[*DATES, None],
                    biological_age=[None, 41.25],
                    results=[None, [], [None]]
                    + [
                        [None, *(sample_row(**result_choices) for _ in range(size))]
                        for size in (1, 4, 8, 45)
                    ],
                )
                for submission_id in [
                    *(make_uuid(4_000 + n) for n in range(90)),
                    *report_ids[:4],
                ]
            ]
        ),
        "change_requests": add_duplicates(
            [
                sample_row(
                    change_id=[change_id],
                    changed_at=[
                        timestamp_at(-1e8),
                        timestamp_at(0),
                        timestamp_at(1),
                        timestamp_at(2),
                    ],
                    table_name=[table],
                    op=[*["update"] * 9, "delete"],
                    row_id=[*ids, unknown_id, patient_ids[3], make_uuid(4_001)],
                    set_columns=[
                        None,
                        [],
                        ["age"],
                        ["sex", "segment", None],
                        ["age", "Sex"],
                    ]
                    + [
                        ["optimal_min", "is_active"],
                        ["optimal_max", "optimal_max", "segment"],
                    ],
                    age=[*AGES, 121],
                    sex=["M", "F", "x", None],
                    segment=[*SEGMENTS, "s" * 41],
                    optimal_min=bounds,
                    optimal_max=bounds,
                    is_active=FLAGS,
                )
                for change_id, (table, ids) in enumerate(
                    [("patients", patient_ids)] * 60
                    + [("analysis_reports", report_ids[:40])] * 60
                    + [("biomarker_thresholds", threshold_ids)] * 30
                )
            ]
        ),
        "import_rows": list(_generate_import_rows(rng)),
        "http_requests": add_duplicates(
            [
                sample_row(
                    request_id=[request_id],
                    ts=[
                        timestamp_at(
                            rng.choice([0, 3_590, 14_400]) + rng.randrange(80) * 2.5
                        )
                    ],
                    method=["GET", "POST", "get", None],
                    path=PATHS,
                    status=[200, 200, 500, 599, 600, None],
                    duration_s=DURATIONS,
                )
                for request_id in range(70)
            ]
        ),
        "metric_samples": add_duplicates(list(_generate_metric_samples(rng))),
    }


def _generate_import_rows(rng: Random) -> Iterator[dict]:
    existing_ids = {
        "biomarker_thresholds": 100,
        "patients": 1_000,
        "analysis_reports": 2_000,
    }

    def generate_valid_value(table: str, field: Field) -> str:
        if field.type == "uuid":
            existing_id = existing_ids.get(field.parent or table, 10_000)
            return make_uuid(
                rng.choice(
                    [existing_id, *range(5_000, 5_012 if field.parent else 5_030)]
                )
            )
        if field.unique:
            return rng.choice(["Beta", "anon_1", *(f"né {n}" for n in range(30))])
        defaults = {
            "boolean": "true",
            "date": "2025-01-31",
            "timestamp": "2025-01-31T23:59:59Z",
        }
        return (
            rng.choice(field.one_of) if field.one_of else defaults.get(field.type, "3")
        )

    for line_id in range(600):
        table = rng.choice(OPERATIONAL_TABLES)
        body = {"unknown key": "ignored"}
        for field in table.fields:
            edge_case = rng.choice(
                [None, None, *EDGE_CASE_STRINGS[field.type.partition("(")[0]]]
            )
            if rng.random() < 0.9:
                body[field.name] = (
                    edge_case
                    if rng.random() < 0.08
                    else generate_valid_value(table.name, field)
                )
        body_json = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        yield {
            "line_id": line_id,
            "received_at": timestamp_at(line_id),
            "table_name": rng.choice([*[table.name] * 30, table.name.upper(), None]),
            "body": (
                rng.choice(INVALID_JSON_OBJECTS) if rng.random() < 0.08 else body_json
            ),
        }


def _generate_metric_samples(rng: Random) -> Iterator[dict]:
    bucket = "http_request_duration_seconds_bucket"
    counters = [
        {"metric": "ingestions_total"},
        {"metric": "red_flags_total"},
        {"metric": "ingestions_total", "path": ""},
        {"metric": "oltp_analyses_total"},
        {"metric": "oltp_biomarker_results_total"},
        *(
            {"metric": "http_requests_total", "path": "/", "status": s}
            for s in ("200", None)
        ),
        {"metric": "http_requests_total", "method": "GET"},
        *(
            {"metric": bucket, "path": "/", "le": le}
            for le in ("0.5", "2.5", "10.0", "+Inf", "x")
        ),
        *({"metric": bucket, "le": le} for le in ("0.1", "+Inf", "NaN", None)),
        {"metric": bucket, "path": "/only-unbounded", "le": "+Inf"},
        {"metric": bucket, "path": "/never-unbounded", "le": "1.0"},
    ]
    gauges = {
        "pg_up": [0, 0, 0, 1, 0.5],
        "up": [0, 1, 1],
        "redflag_rate": [0.29, 0.3, 0.59, 0.6],
    }
    for instance in ("a", "b"):
        for labels in [*counters, *({"metric": metric} for metric in gauges)]:
            seconds, value = 3_000.0, rng.choice([0, 1_000])
            while seconds < 7_500:
                if labels["metric"] not in gauges:
                    value = rng.choice(
                        [*[value] * 5, *[value + 1, value + 7] * 5, 0, 2]
                    )
                elif rng.random() < 0.15:
                    value = rng.choice(gauges[labels["metric"]])
                scraped_value = rng.choice([*[float(value)] * 25, None, nan, inf, -1.0])
                yield labels | {
                    "instance": instance,
                    "ts": timestamp_at(seconds),
                    "value": scraped_value,
                }
                seconds += rng.choice([*[10] * 40, 0.5, 9.5, 11, 20, 60, 300, 1_500])
