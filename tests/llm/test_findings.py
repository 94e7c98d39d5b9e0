"""Tests that findings join to the same documents under every join strategy."""

import pytest
from pyspark.sql import functions as F

from labmart.llm import findings
from labmart.llm.findings import split_by_bloom_filter, join_findings
from labmart.llm.frames import document_key
from labmart.llm.personal_data import find_personal_data
from labmart.operators.lineage import materialize
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    documents = spark.range(30_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        documents, documents.filter("doc_id % 30 = 0"), cells=500
    )
    candidate_ids = {doc_id for (doc_id,) in collect_sorted_rows(candidates_df)}
    assert candidate_ids >= set(range(0, 30_000, 30)) and len(candidate_ids) < 1_100
    assert collect_sorted_rows(unmatched_df) == [
        (doc_id,) for doc_id in range(30_000) if doc_id not in candidate_ids
    ]


@pytest.mark.parametrize(
    "cells", [0, 1, 2**20], ids=["no filter", "full filter", "sparse filter"]
)
def test_large_findings_join_only_to_matching_documents(
    spark, monkeypatch, nothing_is_small, cells
):
    monkeypatch.setattr(findings, "MAX_CELLS", cells)
    marked_rows = [(doc_id, "marked") for doc_id in (None, 1, *range(1, 15))]
    clean_rows = [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        *((n, "clean") for n in range(15, 200)),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, marked_rows + clean_rows), "note"
    )
    findings_df = create_documents_df(spark, marked_rows).select(
        document_key().alias("document"), F.lit(7).alias("note")
    )
    findings_df = materialize(findings_df.distinct(), "test")

    joined_df = join_findings(documents, findings_df)
    expected_df = documents.withColumn("note", F.when(F.col("text") == "marked", 7))
    assert keeps_clashing_columns(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        join_findings(documents, findings_df, "inner")
    ) == collect_sorted_rows(expected_df.filter("note = 7"))


def test_large_personal_data_span_join_uses_no_python_udfs(spark, nothing_is_small):
    # The email address is synthetic.
    rows = [*[(None, "write to ana@example.org")] * 2, (1, None), (2, "nothing here")]
    result_df = find_personal_data(create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "spans.start") == [
        (1, []),
        (2, []),
        *[(None, [9])] * 2,
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Python" not in plan and "Arrow" not in plan
