"""Tests for the nearest-neighbour graph index against brute-force search."""

import math

import numpy as np
import pytest

from labmart.llm.neighbours import build_index
from labmart.llm.queries import find_nearest_embeddings
from labmart.llm.small_world import Graph
from labmart.operators.frames import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import read_sample_column, with_conflicting_columns
from tests.support import get_data_dir, collect_sorted_rows


def embeddings(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def recall(neighbours_df, vectors: dict[int, list[float]], k: int) -> float:
    pairs = set(collect_sorted_rows(neighbours_df, "query_id", "vec_id"))
    exact_neighbours = brute_force.nearest_neighbors(
        vectors, sorted({query_id for query_id, _ in pairs}), k
    )
    return np.mean(
        [
            (query_id, vec_id) in pairs
            for query_id in exact_neighbours
            for vec_id in exact_neighbours[query_id]
        ]
    )


def test_sample_embedding_search_has_exact_scores_and_high_recall(spark):
    vectors = read_sample_column("embeddings", "embedding", "sf0.1")
    neighbours_df = find_nearest_embeddings(spark, get_data_dir("sf0.1"))
    rows = collect_sorted_rows(neighbours_df)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 2_000, 20) for rank in range(1, 21)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        assert score == np.multiply(vectors[query_id], vectors[vec_id]).cumsum()[-1]
    assert recall(neighbours_df, vectors, 20) >= 0.97


def test_merges_results_across_shards_and_query_blocks(
    spark, tmp_path, nothing_is_small
):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(1_500, 16)).tolist())
    )
    vectors[7] = [1e38] * 16
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, str(tmp_path / "index"), shard_vectors=400)
    assert index.graphs.count() == 4
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    measured_recall = recall(
        index.search(queries_df, k=10, beam=30, block_queries=2), vectors, 10
    )
    assert (
        index.recall(queries_df, k=10, beam=30) == pytest.approx(measured_recall)
        and measured_recall >= 0.97
    )


@pytest.mark.parametrize("kind", ["random", "clustered", "uneven norms", "near copies"])
def test_graph_search_has_high_recall_across_vector_distributions(kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 32))
    if kind == "clustered":
        vectors = (
            0.1 * vectors + rng.normal(size=(30, 32))[rng.integers(30, size=3_000)]
        )
    if kind == "uneven norms":
        vectors *= rng.lognormal(size=(3_000, 1))
    if kind == "near copies":
        vectors[::3] = vectors[0] + 0.001 * vectors[::3]
    graph = Graph.build(vectors.astype(np.float32), degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(3_000, 32), (187, 16), (11, 16)]
    candidates, _ = graph.search(graph.vectors[-100:], beam=160)
    exact_neighbours = np.argsort(vectors[-100:] @ vectors.T)[:, -20:]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_neighbours, candidates)
            ]
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [9.0, 9.0]), (6, [1.0, 1.0, 1.0])]
    rows += [
        *((n, [1.0, 0.0]) for n in range(10, 300)),
        *[(7, [2.0, 0.0])] * 2,
        (8, [-1.0, 1e30]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, rows), "node", "length", "shard", "score"
    )
    neighbours_df = build_index(embeddings_df, str(tmp_path / "index")).search(
        embeddings_df.filter("vec_id < 12"), k=3
    )
    assert collect_sorted_rows(neighbours_df.filter("query_id <> 10")) == [
        (7, 1, 10, 2.0),
        (7, 2, 11, 2.0),
        (7, 3, 12, 2.0),
        (8, 1, 10, -1.0),
        (8, 2, 11, -1.0),
        (8, 3, 12, -1.0),
        (11, 1, 7, 2.0),
        (11, 2, 10, 1.0),
        (11, 3, 12, 1.0),
    ]


@pytest.mark.parametrize("size", [0, 1, 5])
def test_returns_all_neighbours_when_index_is_smaller_than_k(spark, tmp_path, size):
    embeddings_df = embeddings(spark, [(n, [n - 2.0, 1.0]) for n in range(size)])
    neighbours_df = build_index(embeddings_df, str(tmp_path / "index")).search(
        embeddings_df, k=20
    )
    assert neighbours_df.count() == size * (size - 1)


def test_high_dimensional_vectors_use_smaller_shards_and_tolerate_empty_shards(
    spark, tmp_path
):
    rows = [(n, [n + 1.0] * (2 if n < 12 else 100)) for n in range(24)]
    embeddings_df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    index = build_index(embeddings_df, str(tmp_path / "index"), shard_bytes=800)
    shards = collect_sorted_rows(index.graphs, "length", "shard")
    high_dim_shards = [shard for length, shard in shards if length == 100]
    assert len(shards) - len(high_dim_shards) == 1 and 4 < len(high_dim_shards) <= max(
        high_dim_shards
    )
    nearest = dict(
        collect_sorted_rows(index.search(embeddings_df, 1), "query_id", "vec_id")
    )
    assert nearest == {n: 11 if n < 12 else 23 for n in range(24)} | {11: 10, 23: 22}
