"""Verify that each query with a SQL definition returns exactly the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from labmart.definitions import load_sql_definition
from labmart.queries import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.support import assert_tables_equal, get_data_dir, run_sql, write_tables

# These jobs have no single correct result or are hard to express in SQL.
# They are covered by their own packages' tests.
JOBS_WITHOUT_SQL = {
    "approx_distinct_patients",
    "approx_value_quantiles",
    "audit_store_rules",
    "biological_age_model",
    "extract_report_documents",
    "ingest_uploaded_documents",
    "patient_profile_clusters",
    "red_flag_risk_model",
}

# Generated columns omitted from the SQL definitions. The first in each list is the output's key.
GENERATED_COLUMNS = {
    "append_reports_with_defaults": ["id"],
    "build_dim_biomarker": ["biomarker_key"],
    "build_dim_lab": ["lab_key"],
    "build_dim_patient": ["patient_key"],
    "build_fact_analysis": ["analysis_key", "patient_key", "lab_key"],
    "build_fact_measurement": ["measurement_key"],
    "pseudonymize_patients": ["pseudonym", "patient_id"],
    "register_patients": ["id"],
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "only rules"])
def data(request, awkward, tmp_path_factory) -> str:
    if request.param == "only rules":
        rule_tables = {
            name: generate_edge_case_tables()[name]
            for name in ("biomarker_thresholds", "rule_catalog")
        }
        return write_tables(tmp_path_factory.mktemp("only-rules"), **rule_tables)
    return awkward if request.param == "awkward" else get_data_dir(request.param)


@pytest.fixture(scope="module")
def answers(request, spark, data) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each spends most of its time waiting on small data."""
    selected_queries = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_query_matches_its_definition.__name__
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, data).toArrow(), QUERIES[name])
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in JOBS_WITHOUT_SQL]
)
def test_query_matches_its_definition(name, data, answers):
    actual = answers[name].result()
    generated_columns = GENERATED_COLUMNS.get(name, [])
    assert_tables_equal(
        actual.drop_columns(generated_columns), run_sql(data, load_sql_definition(name))
    )
    if generated_columns and generated_columns[0].endswith("_key"):
        assert sorted(actual[generated_columns[0]].to_pylist()) == list(
            range(1, actual.num_rows + 1)
        )
