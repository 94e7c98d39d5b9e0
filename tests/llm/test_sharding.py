"""Tests for extendible hashing against a reference that splits one bucket at a time."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from labmart.llm import sharding
from labmart.llm.queries import export_document_shards
from labmart.llm.sharding import find_document, read_shards, shard_documents
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows

SHARD_SIZE_LIMIT = 1_000
ROWS = [(n, "x" * (900 if n % 40 == 0 else n * 7 % 60)) for n in range(400)]


def split(documents: list[tuple], prefix: str = "") -> dict[int, str]:
    """Map each document ID to its shard, given (doc_id, hash bits, size in bytes) tuples."""
    bucket = [document for document in documents if document[1].startswith(prefix)]
    if sum(size for _, _, size in bucket) <= SHARD_SIZE_LIMIT:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in bucket}
    return split(bucket, prefix + "0") | split(bucket, prefix + "1")


def get_shard_assignments(spark, rows: list[tuple]) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            shard_documents(
                create_documents_df(spark, rows), SHARD_SIZE_LIMIT
            ).documents,
            "doc_id",
            "shard",
        )
    )


@pytest.mark.parametrize("bits_per_pass", [5, 12])
def test_splits_only_oversized_buckets(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    expected = split(
        collect_sorted_rows(
            create_documents_df(spark, ROWS).select(
                "doc_id", hash_bits, F.length("text") + 8
            )
        )
    )
    assert len(set(map(len, expected.values()))) > 3
    assert get_shard_assignments(spark, ROWS) == expected


def test_adding_a_document_splits_only_the_overflowing_shard(spark):
    before = get_shard_assignments(spark, ROWS)
    after = get_shard_assignments(spark, [*ROWS, (999, "x" * 990)])
    reassigned_ids = {doc_id for doc_id in before if after[doc_id] != before[doc_id]}
    assert len({before[doc_id] for doc_id in reassigned_ids}) == 1
    assert all(after[doc_id].startswith(before[doc_id]) for doc_id in reassigned_ids)


def test_edge_case_rows_round_trip_and_support_lookup_by_id(
    spark, tmp_path, nothing_is_small
):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 200_000),
        (None, "a"),
        (None, "b"),
        *ROWS[4:30],
    ]
    rows += [(50, "copy " * 10)] * 100
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "n_bytes"
    )
    output_dir = str(tmp_path / "sharded")
    shard_documents(documents, SHARD_SIZE_LIMIT).write(output_dir)

    stored_df = read_shards(spark, output_dir)
    assert keeps_clashing_columns(stored_df)
    assert Counter(collect_sorted_rows(stored_df, "doc_id", "text")) == Counter(rows)
    shard_sizes = collect_sorted_rows(
        stored_df.groupBy("shard").agg(F.sum("n_bytes"), F.count("*"))
    )
    assert [
        (name[:8], size, n) for name, size, n in shard_sizes if size > SHARD_SIZE_LIMIT
    ] == [("overflow", 400_008, 1)]
    assert len(stored_df.inputFiles()) == len(shard_sizes)
    for doc_id, expected_count in {1: 1, 50: 100, None: 2, 777: 0}.items():
        assert find_document(spark, output_dir, doc_id).count() == expected_count


def test_handles_empty_table(spark, tmp_path):
    shard_documents(create_documents_df(spark, [])).write(str(tmp_path / "none"))
    assert find_document(spark, str(tmp_path / "none"), 1).collect() == []


def test_exports_all_sample_documents(spark):
    expected_sizes = {
        doc_id: len(text.encode()) + 8
        for doc_id, text in read_sample_column("documents", "text").items()
    }
    exported_df = export_document_shards(spark, get_data_dir("sf0.01"))
    assert collect_sorted_rows(exported_df, "doc_id", "n_bytes") == sorted(
        expected_sizes.items()
    )
