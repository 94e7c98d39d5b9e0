"""Tests for language identification: accuracy, calibration, rejection and full-text scoring."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labmart.llm import subwords
from labmart.llm.language import LanguageModel, fit_language_model
from labmart.llm.queries import predict_document_languages, read_table
from labmart.llm.subwords import NUM_BUCKETS, Subwords
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    read_sample_column,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows

GREEK = "αβγδεζηθικλμνξοπ"
CYRILLIC = "абвгдежзиклмнопр"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    documents = read_table(spark, get_data_dir("sf0.01"), "documents")
    return fit_language_model(documents.filter("doc_id < 700"))


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    true_languages = read_sample_column("documents", "lang")
    held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in true_languages}
    predictions = collect_sorted_rows(
        predict_document_languages(spark, get_data_dir("sf0.01"))
    )
    assert [row[:2] for row in predictions] == sorted(held_out.items())
    assert (
        np.mean(
            [
                row[2] == true_languages[row[0]] and not row[4]
                for row in predictions
                if row[1]
            ]
        )
        >= 0.98
    )

    relabelled = pa.array(
        ["xx" if held_out[n] else lang for n, lang in true_languages.items()]
    )
    documents = (
        read_sample_table("documents").select([0, 1]).append_column("lang", relabelled)
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert (
        collect_sorted_rows(predict_document_languages(spark, str(tmp_path)))
        == predictions
    )


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(model):
    held_out_rows = [
        row
        for row in read_sample_table("documents").to_pylist()
        if row["doc_id"] >= 700
    ]
    words = [
        (word, row["lang"])
        for row in held_out_rows
        for word in row["text"].split()[20:30]
    ]
    predictions = pa.record_batch(
        model.predict(pa.array([word for word, _ in words]))
    ).to_pandas()
    is_correct = predictions.lang_pred == [lang for _, lang in words]
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.06)
    assert (
        is_correct[~predictions.rejected].mean()
        > 0.95
        > 0.8
        > is_correct[predictions.rejected].mean()
    )


def test_unknown_script_is_rejected_but_still_gets_a_prediction(model):
    (prediction,) = model.predict(
        pa.array([generate_text(0, 200, CYRILLIC)])
    ).to_pylist()
    assert prediction["rejected"] and prediction["lang_pred"] in model.languages


def test_counts_all_subwords_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(subwords, "POSITIONS_AT_ONCE", 3)
    weights = np.arange(NUM_BUCKETS)[:, None].clip(0, 1)
    counts = Subwords(pa.array(["A", None, "12", "abc, de!"])).sums(weights)
    padded_words = [[" a "], [], [], [" abc ", " de "]]
    ngrams_per_text = [
        [
            w[start : start + n]
            for w in words
            for n in (1, 2, 3, 4)
            for start in range(len(w) - n + 1)
        ]
        for words in padded_words
    ]
    assert counts[:, 0].tolist() == [
        len(ngrams) - ngrams.count(" ") for ngrams in ngrams_per_text
    ]


def test_supports_more_languages_than_dimensions(spark):
    alphabets = ["abcd", "efgh", "ijkl", GREEK, CYRILLIC]
    rows = [
        (n, generate_text(n, 20, alphabets[n % 5]), f"lang{n % 5}") for n in range(60)
    ]
    predictions_df = fit_language_model(
        create_documents_df(spark, rows[:40]), dimensions=4
    ).identify(create_documents_df(spark, rows))
    assert predictions_df.filter("lang_pred <> lang").collect() == []


def test_handles_edge_case_rows(spark):
    ends_in_greek = f"{generate_text(1, 2_000)} {generate_text(2, 100_000, GREEK)}"
    training_rows = [
        (1, generate_text(1, 50), "latin"),
        *[(None, generate_text(2, 50, GREEK), "greek")] * 2,
    ]
    edge_case_rows = [
        (2, None, "none"),
        (3, "", "none"),
        (4, "12 - ́!", "none"),
        (5, ends_in_greek),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, training_rows + edge_case_rows), "score", "text_hash"
    )
    predictions_df = fit_language_model(documents).identify(documents)
    assert keeps_clashing_columns(predictions_df)
    assert collect_sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score)", "rejected")
    ) == [
        (1, "latin", 1, False),
        *((n, "und", 0, True) for n in (2, 3, 4)),
        (5, "greek", 1, False),
        *[(None, "greek", 1, False)] * 2,
    ]


def test_handles_empty_table(spark):
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert untrained_model.identify(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        untrained_model.identify(create_documents_df(spark, [(1, "text")])), "lang_pred"
    ) == [("und",)]
