"""Tests for k-nearest-neighbour quality scoring: accuracy, vote weighting and label leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labmart.llm import quality
from labmart.llm.quality import fit_quality_model
from labmart.llm.queries import compute_quality_scores
from labmart.operators.frames import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    read_sample_column,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_label_leakage(spark, tmp_path):
    true_labels = read_sample_column("labels", "quality")
    scored_rows = collect_sorted_rows(
        compute_quality_scores(spark, get_data_dir("sf0.01"))
    )
    assert [row[:2] for row in scored_rows] == [
        (n, is_held_out(n)) for n in range(1_000)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored_rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        is_correct = [
            row[3] == label
            for row in scored_rows
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= min_recall

    flipped_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    relabelled = pa.table({"doc_id": list(true_labels), "quality": flipped_labels})
    pq.write_table(relabelled, tmp_path / "labels.parquet")
    pq.write_table(
        read_sample_table("documents").select([0, 1]), tmp_path / "documents.parquet"
    )
    rescored_rows = collect_sorted_rows(compute_quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows]
    )


def test_scores_are_cosine_weighted_votes_of_a_bounded_sample(spark, monkeypatch):
    # The two classes have the same shapes and lengths, and differ only in their vocabulary.
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(generate_text(n % 2, 60).split(), 40)) for n in range(200)
    ]
    labels_df = labels(spark, [(n, n % 2 if n % 10 else 1) for n in range(150)])
    model = fit_quality_model(
        create_documents_df(spark, enumerate(texts)), labels_df, 100, neighbours=5
    )
    assert 70 < len(model.labels) <= 100

    similarities = model.space.vectors(pa.array(texts)) @ model.examples.T
    weights = np.where(similarities >= np.sort(similarities)[:, [-5]], similarities, 0)
    expected = weights @ model.labels / weights.sum(axis=1)
    monkeypatch.setattr(quality, "PRODUCTS_AT_ONCE", 700)
    assert model.votes(pa.array(texts)) == pytest.approx(expected)
    assert np.mean((expected[150:] > 0.5) == np.arange(50) % 2) > 0.9


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), *((n, "the same") for n in (3, 4, 5, 5, None))]
    documents = create_documents_df(
        spark, [*rows, (6, generate_text(0, 100_000).upper())]
    )
    labels_df = labels(
        spark, [(1, 1), (3, 1), (4, 0), (5, 0), (5, 1), (6, 0), (6, None), (None, 1)]
    )
    model = fit_quality_model(
        with_conflicting_columns(documents, "label"), labels_df, neighbours=1
    )
    scored_df = model.score(with_conflicting_columns(documents, "score"))
    assert keeps_clashing_columns(scored_df)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores == pytest.approx([0, 0, 0.5, 0.5, 0.5, 0.5, 0, 0.5])


def test_handles_empty_tables(spark):
    model = fit_quality_model(create_documents_df(spark, []), labels(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "text"), (2, "")])), "score"
    ) == [(0,), (0.5,)]
