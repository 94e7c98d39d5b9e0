"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from labmart.llm.chosen_path import ChosenPathConfig
from labmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from labmart.llm.queries import find_near_duplicate_components
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    keeps_clashing_columns,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows


def expected_rows(
    texts: dict[int, str], shingle_size: int, threshold: str
) -> list[tuple]:
    components = brute_force.connected_components(texts, shingle_size, threshold)
    return sorted(
        (
            doc_id,
            len(brute_force.shingles(text, shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    )


def test_sample_corpus_components_match_brute_force(spark):
    expected = expected_rows(read_sample_column("documents", "text"), 3, "0.85")
    assert (
        collect_sorted_rows(
            find_near_duplicate_components(spark, get_data_dir("sf0.01"))
        )
        == expected
    )


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    words = generate_text(0, 200).split()
    # Pairs sharing 85 and 84 of 100 shingles, then a chain whose endpoints barely overlap.
    texts = [
        words[:102],
        words[:87],
        generate_text(1, 102).split(),
        generate_text(1, 86).split(),
    ]
    texts += [
        generate_text(2, 200).split()[start : start + 100] for start in range(0, 100, 5)
    ]
    texts = dict(enumerate(map(" ".join, texts)))
    actual = collect_sorted_rows(
        find_near_duplicates(
            create_documents_df(spark, texts.items()), ChosenPathConfig(3, 0.85)
        )
    )
    assert [row[2] for row in actual] == [0, 0, 2, 3, *[4] * 20]


def test_oversized_nodes_do_not_drop_matches(spark, nothing_is_small):
    rng, texts = Random(0), {}
    for n in range(240):
        # A dense cluster with some members just below the threshold, plus loosely paired templated pages.
        if n % 2:
            texts[n] = replace_words(
                generate_text(1, 100), rng.sample(range(100), 1 if n % 7 else 3), n
            )
        else:
            texts[n] = f"{generate_text(2, 80)} {generate_text(n // 4 + 10, 14)} end{n}"
    expected = expected_rows(texts, 3, "0.85")
    assert 60 < sum(row[3] for row in expected) < 90
    config = ChosenPathConfig(3, 0.85, descents=2, capacity=16, recall=0.999)
    assert (
        collect_sorted_rows(
            find_near_duplicates(create_documents_df(spark, texts.items()), config)
        )
        == expected
    )


def test_single_tree_recall_matches_estimate_used_for_tree_count():
    config = ChosenPathConfig(1, 0.8)
    num_pairs = 1_000
    texts = [
        generate_text(n, num_words) for n in range(num_pairs) for num_words in (50, 40)
    ]
    roots = config.random_numbers(num_pairs, purpose=0).repeat(2)
    shingle_sets = list(config.shingle_sets(pa.array(texts)))
    nodes = config.descend(shingle_sets, roots, np.ones(2 * num_pairs, int)).to_pylist()
    collision_rate = np.mean(
        [bool(set(left) & set(right)) for left, right in zip(nodes[::2], nodes[1::2])]
    )
    assert collision_rate == pytest.approx(
        config.found(0.8, config.levels, trees=1), abs=0.05
    )
    for variant in (ChosenPathConfig(), ChosenPathConfig(3, 0.85)):
        assert (
            variant.found(variant.threshold, variant.levels, variant.trees)
            > 1 - 1 / 5_000
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        *[(9, long_text)] * 2,
        (None, replace_words(long_text, [5])),
        (9, "other"),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "n_shingles"
    )
    assert collect_sorted_rows(find_near_duplicates(documents)) == [
        *((n, 0, n, True) for n in (1, 2, 3, 4)),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((n, 1, n, True) for n in (7, 8, 9)),
        *[(9, 99_996, 9, True)] * 2,
        (None, 99_996, 9, False),
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns and keeps_clashing_columns(
        deduplicated_df
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        9,
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
