"""Tests for base spans against reference regexes, and for spans added by weak supervision.

All names, addresses, numbers and credentials in this module are synthetic.
"""

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from labmart.llm.personal_data import find_personal_data, redact_spans
from labmart.llm.queries import find_personal_data_spans
from labmart.llm.weak_supervision import fit_span_classifier
from labmart.operators.frames import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows

NUMBERS = ["0", "255", "256", "1.2.", "007.", "4111111111111111", "55 512"]
TEXT_FRAGMENTS = [*"aé😀@.+- _(\n", "b.c", *NUMBERS]


def test_sample_corpus_base_spans_match_reference_and_clean_texts_have_no_spans(spark):
    texts = read_sample_column("documents", "text")
    result_rows = find_personal_data_spans(spark, get_data_dir("sf0.01")).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        spans = brute_force.find_base_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}|@", texts[row.doc_id])


def test_base_spans_match_reference_on_fuzzed_and_edge_case_rows(spark):
    rng = Random(0)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for n in range(1_500)]
    rows += [(1, None), (2, ""), *[(None, "a@b.c_d@e.f +378282246310005")] * 2]
    expected = Counter(
        (n, tuple(brute_force.find_base_spans(text))) for n, text in rows
    )
    kind_counts = Counter(kind for _, spans in expected for kind, _, _ in spans)
    assert len(kind_counts) == 4 and min(kind_counts.values()) > 3

    # Long repeated runs cause stack overflows or catastrophic backtracking in naive regexes.
    pathological_text = f"{'a' * 300_000} {'1' * 300_000}, x@{'y.' * 50_000}z"
    expected[-1, (("email", 600_003, len(pathological_text)),)] = 1
    rows.append((-1, pathological_text))
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "kind", "value"
    )
    result_df = find_personal_data(documents)
    assert keeps_clashing_columns(result_df)
    base_spans = (
        (row.doc_id, tuple(s[:3] for s in row.spans if s.base))
        for row in result_df.collect()
    )
    assert Counter(base_spans) == expected


def test_weak_supervision_adds_personal_data_spans_without_false_positives(spark):
    redactions = {
        "Ask Dr. Maria Garcia today": "Ask <name> today",
        "it was signed by John Smith.": "it was signed by <name>.",
        "she lives at 12 Maple Grove Road": "she lives at <address>",
        "call (415) 555-0134 or +1 (415) 555-0199": "call <phone> or <phone>",
        "my SSN is 123-45-6789": "my SSN is <ssn>",
        "card 4111 1111 1111 1112, mistyped": "card <card>, mistyped",
        "write to jo [at] example [dot] org 😀 jo@example.org": "write to <email> 😀 <email>",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "<secret>"',
    }
    redactions |= {
        text: text
        for text in (
            "under the General Public License",
            "see Golden Gate from here",
            "order 9000123456789012 has left",
            "commit 0123456789abcdef0123456789abcdef",
            "pi is 3.14159265358979312",
            "part 123-456-7890",
        )
    }
    result_df = find_personal_data(create_documents_df(spark, enumerate(redactions)))
    assert (
        dict(
            collect_sorted_rows(
                result_df.select("text", redact_spans(result_df.text, result_df.spans))
            )
        )
        == redactions
    )


def test_classifier_recovers_reliabilities_and_uses_features_when_all_labelers_abstain(
    spark,
):
    rng = Random(0)
    reliabilities = [0.95, 0.85, 0.75, 0.65]
    rows = []
    for _ in range(6_000):
        true_label = rng.choice([1, -1])
        votes = [
            true_label if rng.random() < reliability else -true_label
            for reliability in reliabilities
        ]
        informative_feature = (true_label if rng.random() < 0.8 else -true_label) + 1
        rows.append(
            (
                False,
                [vote * (rng.random() < 0.8) for vote in votes],
                [informative_feature],
            )
        )
    spans_df = create_small_df(
        spark, rows, "certain boolean, votes array<int>, features array<int>"
    )
    classifier = fit_span_classifier(spans_df, labelers=4)
    assert classifier.reliabilities == pytest.approx(reliabilities, abs=0.03)
    abstained_df = spans_df.select("features", F.lit([0] * 4).alias("votes")).distinct()
    probabilities = [
        probability
        for (probability,) in collect_sorted_rows(
            abstained_df.select(classifier.probability())
        )
    ]
    assert probabilities == pytest.approx([0.2, 0.8], abs=0.04)


def test_handles_empty_table(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
