"""Tests for Elias-Fano encoding, tokenization and lossless token file round trips."""

import math
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labmart.llm import elias_fano, tokenizing
from labmart.llm.elias_fano import EliasFano
from labmart.llm.queries import compute_token_digests
from labmart.llm.token_files import Segment, read_token_files, write_token_files
from labmart.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tests.support import settings as spark_settings

TEXT_FRAGMENTS = [
    *" \n\t\xa0 　\x85\x1f\x00aé1.€😀",
    "  ",
    "'s",
    ",\n",
    " word",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40))
def test_elias_fano_round_trips_sorted_sequences(values):
    values.sort()
    decoded = EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert decoded.between(0, len(values)).tolist() == list(decoded) == values


def test_elias_fano_uses_near_minimal_space_and_supports_random_access():
    values = np.random.default_rng(0).geometric(1 / 1_000, 5_000).cumsum()
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < 2.3 + math.log2(values[-1] / len(values))
    decoded = EliasFano(encoded)
    assert all(
        decoded[index] == values[index] for index in (0, 255, 256, 257, 2_560, 4_999)
    )
    assert decoded.between(250, 770).tolist() == values[250:770].tolist()
    with pytest.raises(ValueError, match="decrease"):
        elias_fano.encode(values[::-1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    path = get_tokenizer_path(name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_sample_corpus_round_trips_exactly(spark, encode):
    texts = sorted(read_sample_column("documents", "text", "sf0.001").items())
    encoded = [np.array([*encode(text), 2], "<u4") for _, text in texts]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(
        dict(texts), start_offsets, map(len, encoded), map(zlib.crc32, encoded)
    )
    assert collect_sorted_rows(
        compute_token_digests(spark, get_data_dir("sf0.001"))
    ) == list(expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_segments_and_partitions(
    spark, tmp_path, encode, end_id
):
    rows = [
        (-(2**63), "first"),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 9))] * 3,
        (4, "ab " * 50_000),
    ]
    rows += [
        *((n, generate_text(n, 9)) for n in range(5, 40)),
        (2**63 - 1, "last"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "tokens")
    documents = create_documents_df(spark, rows[::-1])
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        conflicting_df = with_conflicting_columns(documents, "part", "origin")
        write_token_files(
            conflicting_df, output_dir, get_tokenizer_path(), end_id, segment_bytes=160
        )

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, [*encode(text), end_id]) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert (
        sorted(read_token_files(spark, output_dir, doc_id=3).collect()) == actual[3:6]
    )

    segments = (
        spark.read.parquet(f"{output_dir}/segments").orderBy("part", "offset").collect()
    )
    assert len(segments) > len({row.part for row in segments}) > 1
    assert Segment.of(segments[0].asDict())[1].tolist() == [end_id]


def test_handles_empty_table(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "none"), get_tokenizer_path(), 2
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
