"""Test models for holdout quality, reproducibility and data leakage."""

import math

import numpy as np
import pytest
from labmart.models import (
    biological_age,
    biological_age_model,
    patient_profile_clusters,
    red_flag_risk_model,
)
from labmart.models.common import HOLDOUT_START_DATE
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    settings,
    make_uuid,
)


def test_age_model_scores_all_holdout_reports_without_label_leakage(
    spark, awkward, folder_of
):
    tables = generate_edge_case_tables()
    holdout_reports = [
        r for r in tables["analysis_reports"] if r["report_date"] >= HOLDOUT_START_DATE
    ]
    for report in holdout_reports:
        report["biological_age"] = 999
    original, relabelled = (
        dict(
            collect_sorted_rows(
                biological_age_model(spark, data_dir), "report_id", "predicted_age"
            )
        )
        for data_dir in (awkward, folder_of(**tables))
    )
    assert original.keys() == {report["id"] for report in holdout_reports}
    assert all(map(math.isfinite, original.values()))
    assert relabelled == original


def test_risk_model_has_no_same_day_leakage(spark, awkward, folder_of):
    tables = generate_edge_case_tables()
    latest_date = max(report["report_date"] for report in tables["analysis_reports"])
    latest_reports = {
        r["id"]: r
        for r in tables["analysis_reports"]
        if r["report_date"] == latest_date
    }
    for report in latest_reports.values():
        report.update(has_red_flags=True, red_flag_count=9, optimality_score=0)
    for result in tables["biomarker_results"]:
        if result["report_id"] in latest_reports:
            result.update(is_red_flag=True, optimality_status="ABOVE_OPTIMAL")
    original_df, modified_df = (
        red_flag_risk_model(spark, data_dir)
        for data_dir in (awkward, folder_of(**tables))
    )
    assert collect_sorted_rows(modified_df, "report_id", "risk") == collect_sorted_rows(
        original_df, "report_id", "risk"
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(original_df, "risk"))

    expected_sql = f"""
        SELECT id AS report_id, patient_id,
               (SELECT count(*) FROM analysis_reports e
                WHERE e.patient_id = r.patient_id AND e.report_date < r.report_date)
                   AS prior_reports,
               has_red_flags
        FROM analysis_reports r
        WHERE report_date >= '{HOLDOUT_START_DATE}' AND patient_id IN (SELECT id FROM patients)
    """
    assert_tables_equal(
        original_df.drop("risk").toArrow(), run_sql(awkward, expected_sql)
    )


def test_clusters_do_not_depend_on_row_order_or_partitioning(spark, awkward, folder_of):
    reversed_dir = folder_of(
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    )
    expected = collect_sorted_rows(
        patient_profile_clusters(spark, awkward), "patient_id", "cluster"
    )
    partitioning_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, partitioning_conf):
        clusters_df = patient_profile_clusters(spark, reversed_dir)
        assert collect_sorted_rows(clusters_df, "patient_id", "cluster") == expected


@pytest.mark.parametrize("model", [biological_age_model, patient_profile_clusters])
def test_unmeasured_biomarkers_do_not_affect_predictions(
    spark, awkward, folder_of, model
):
    tables = generate_edge_case_tables()
    unused_thresholds = (
        {"id": make_uuid(10**6 + n), "name": f"n{n}", "category": f"c{n}"}
        for n in range(4_200)
    )
    tables["biomarker_thresholds"] += unused_thresholds
    expected, actual = (
        collect_sorted_rows(model(spark, data_dir))
        for data_dir in (awkward, folder_of(**tables))
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=0.5
    )


@pytest.mark.parametrize(
    "model", [biological_age_model, red_flag_risk_model, patient_profile_clusters]
)
@pytest.mark.parametrize("lacking", ["everything", "thresholds", "history", "variety"])
def test_models_handle_empty_or_degenerate_training_data(
    spark, folder_of, model, lacking
):
    tables = {} if lacking == "everything" else generate_edge_case_tables()
    if lacking == "thresholds":
        del tables["biomarker_thresholds"]
    for report in tables.get("analysis_reports", []):
        if lacking == "history":
            report["report_date"] = HOLDOUT_START_DATE
        if lacking == "variety":
            patient_id = tables["patients"][0]["id"]
            report.update(has_red_flags=False, biological_age=40, patient_id=patient_id)
    predictions = [row[-1] for row in model(spark, folder_of(**tables)).collect()]
    assert all(map(math.isfinite, predictions))
