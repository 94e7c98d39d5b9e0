"""Tests for shared operator utilities: joins, sampling, connected components and tokenisation."""

from collections import Counter
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labmart.llm.components import connected_components
from labmart.llm.frames import (
    stratified_sample,
    skew_join_lookup,
    skew_join_many,
    merge_intervals,
)
from labmart.llm.texts import WHITE_SPACE, Words, build_translation_table, iter_slices
from labmart.operators.frames import create_small_df
from labmart.operators.lineage import materialize
from tests.llm import brute_force
from tests.support import collect_sorted_rows
from tests.support import settings as spark_settings


def test_skew_join_lookup_spreads_hot_key_across_partitions(spark, nothing_is_small):
    df = spark.range(900, numPartitions=6).selectExpr("if(id % 3 = 0, 0, id) AS key")
    counts = (
        df.filter("key < 800").groupBy("key").agg(F.count("*").alias("occurrences"))
    )
    lookup = materialize(counts.withColumn("twice", F.col("key") * 2), "test")
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_join_lookup(df, lookup, "key", "left").withColumn(
            "task", F.spark_partition_id()
        )
        actual = collect_sorted_rows(joined)
    assert len(actual) == 900
    assert all(
        doubled == (2 * key if key < 800 else None) for key, doubled, _ in actual
    )
    assert len({partition_id for key, _, partition_id in actual if key == 0}) > 1


def test_skew_join_many_spreads_hot_key_and_returns_all_matches(
    spark, nothing_is_small
):
    df = spark.range(900, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    matches = create_small_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (3, "d")], "key long, name string"
    )
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_join_many(df, materialize(matches, "test"), "key")
        actual = collect_sorted_rows(
            joined.select("id", "name", F.spark_partition_id().alias("task"))
        )
    expected = [
        (1, "c"),
        *((row_id, name) for row_id in range(0, 900, 3) for name in "ab"),
    ]
    assert [row[:2] for row in actual] == sorted(expected)
    assert len({partition_id for _, name, partition_id in actual if name == "a"}) > 1


def test_stratified_sample_is_bounded_and_keeps_all_rows_of_rare_stratum(spark):
    df = spark.range(5_000).selectExpr("id", "if(id < 20, NULL, id % 2) AS kind")
    sample = collect_sorted_rows(stratified_sample(df, 300, ["kind"]))
    sizes = Counter(kind for _, kind in sample)
    assert sizes[None] == 20 and all(70 < sizes[kind] < 130 for kind in (0, 1))
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(5), 300, ["kind"]))
        == sample
    )


def test_merges_overlapping_adjacent_and_nested_intervals(spark):
    intervals = [
        (1, 0, 9),
        (1, 2, 3),
        (1, 5, 6),
        (1, 9, 11),
        (1, 12, 13),
        (1, 12, 13),
        (2, 0, 1),
    ]
    merged = merge_intervals(
        create_small_df(spark, intervals, "key int, start int, end int"), "key"
    )
    assert collect_sorted_rows(
        merged, "key", "spans.start", "spans.end", "covered"
    ) == [
        (1, [0, 12], [11, 13], 12),
        (2, [0], [1], 1),
    ]


def test_long_chain_forms_one_connected_component(spark):
    vertices = Random(0).sample(range(1_000), 60)
    chain, star = vertices[:50], vertices[50:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    labels = dict(
        collect_sorted_rows(
            connected_components(create_small_df(spark, edges, "a long, b long"))
        )
    )
    assert labels.keys() == set(vertices)
    assert [len({labels[v] for v in subset}) for subset in (chain, star, vertices)] == [
        1,
        1,
        2,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aA \n\x00é😀", max_size=30), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:],
        build_translation_table(WHITE_SPACE, True),
    )
    expected = [
        brute_force.split_words(text and text.replace("A", "a")) for text in texts
    ]
    assert actual.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_slices_respect_size_limits_without_splitting_texts():
    texts = pa.array(["aaa", "bb", None, "c" * 9, "", "", "", "", "d"])
    bounds = [
        (row_slice.start, row_slice.stop)
        for row_slice in iter_slices(texts, max_bytes=5, max_rows=3)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 7), (7, 9)]
