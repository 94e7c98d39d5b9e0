"""Tests for source mixing: target sizes, whole-document upsampling and Pareto sampling."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from labmart.llm.mixing import mix_sources, weights_by_source, explode_copies
from labmart.llm.queries import compute_source_mix, build_training_mix
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows


def test_sample_corpus_sources_are_within_tolerance_of_targets(spark):
    sources = read_sample_column("documents", "source")
    texts = read_sample_column("documents", "text")
    mixed_rows = compute_source_mix(spark, get_data_dir("sf0.01")).collect()
    source_sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    for row in mixed_rows:
        assert row.size == len(brute_force.split_words(texts[row.doc_id]))
        assert row.taken in (0, row.size, 2 * row.size)
        source_sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
        max_doc_sizes |= Counter({sources[row.doc_id]: row.size})
    weights = dict(zip(sorted(source_sizes), cycle([3, 1, 2])))
    targets = brute_force.allocate_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), max_copies=2
    )
    assert len(mixed_rows) == len(texts)
    assert {sources[row.doc_id]: row.target for row in mixed_rows} == pytest.approx(
        targets
    )
    assert {sources[row.doc_id]: row.source_size for row in mixed_rows} == source_sizes
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    documents = spark.range(30_000).selectExpr("id AS doc_id", "'web' AS source")
    size = F.lit([1, 4, 400])[(F.col("doc_id") % 3).cast("int")]
    fraction = (0.2 * 1 + 0.4 * 4 + 400) / 405
    mixed_df = mix_sources(documents, F.lit(1.0), fraction, size=size, fixed_count=True)
    stats_by_size = collect_sorted_rows(
        mixed_df.groupBy("size").agg(F.avg("inclusion"), F.avg("copies"))
    )
    assert [row[1] for row in stats_by_size] == pytest.approx([0.2, 0.4, 1])
    assert [row[2] for row in stats_by_size] == pytest.approx([0.2, 0.4, 1], abs=0.015)
    assert explode_copies(mixed_df).count() == 2_000 + 4_000 + 10_000


def test_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, nothing_is_small
):
    documents = spark.range(600).selectExpr(
        "id AS doc_id", "chr(97 + id % 3) AS source"
    )

    def collect_sample(df, seed: int) -> list[tuple]:
        weights = weights_by_source({"a": 5, "b": 1})
        return collect_sorted_rows(
            explode_copies(mix_sources(df, weights, size=F.lit(1), seed=seed))
        )

    sample = collect_sample(documents, seed=1)
    assert Counter(row[1] for row in sample) == {"a": 500, "b": 100}
    assert set(Counter(row[0] for row in sample if row[1] == "a").values()) == {2, 3}
    assert (
        collect_sample(documents.repartition(5), seed=1)
        == sample
        != collect_sample(documents, seed=2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, generate_text(1, 50_000), None, "B"),
        (2, None, None, "a"),
        (3, " \t\n", None, "a"),
        *[(4, "one two", None, "é")] * 2,
        (None, "one word", None, None),
    ]
    mixed_df = build_training_mix(
        with_conflicting_columns(
            create_documents_df(spark, rows), "size", "target", "copies"
        )
    )
    assert keeps_clashing_columns(explode_copies(mixed_df))
    assert collect_sorted_rows(
        mixed_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 50_000, 50_000, pytest.approx(1.5 * 50_005 - 10), 50_000),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        *[(4, 2, 4, 8, 4)] * 2,
        (None, 1, 1, 2, 2),
    ]


def test_handles_empty_table(spark):
    assert build_training_mix(create_documents_df(spark, [])).collect() == []
