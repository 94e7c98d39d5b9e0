"""Tokenize text with the tokenizers library, caching token ids to avoid re-encoding words."""

import json
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from labmart.llm.texts import (
    SPACE,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
    to_utf8_buffer,
)

REMEMBERED_PIECES = 500_000
LINE_FEED = ord("\n")
PUNCTUATION_MARKS = ".,;:!?"

# Lookup tables for the possible first and last bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(range(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_MAY_END_WHITESPACE = np.isin(range(256), [*range(SPACE + 1), *range(0x80, 0xC0)])
_IS_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))


class TextEncoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)`` exactly.

    A byte-level tokenizer encodes each word independently, so texts are split into pieces at word
    boundaries and only uncached pieces are passed to the library. Other tokenizer types receive the
    full texts. Truncation and padding are disabled.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_word_splitting(json.loads(config_json))
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_piece:
            encoded = self._ask(pc.fill_null(texts, "").to_pylist(), pieces=False)
            return _concat_token_ids(encoded), counts_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        data, offsets = to_utf8_buffer(texts)
        is_split_point = _find_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        ids, counts = self._encode_pieces(pieces)
        return ids, counts_to_offsets(counts)[np.searchsorted(split_points, offsets)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        uncached = dict_encoded.dictionary[num_cached:]
        batches = (uncached[rows].to_pylist() for rows in iter_slices(uncached))
        new_ids = _concat_token_ids(
            self._ask([batch], pieces=True)[0] for batch in batches
        )
        new_ends = np.searchsorted(
            counts_to_offsets(self._token_bytes[new_ids]),
            to_utf8_buffer(uncached)[1][1:],
        )
        ids = np.concatenate([self._ids, new_ids])
        bounds = np.concatenate([self._bounds, len(self._ids) + new_ends])

        # Frequent pieces tend to appear early, so keep the earliest entries when the cache is full.
        self._pieces = dict_encoded.dictionary[:REMEMBERED_PIECES]
        self._bounds = bounds[: REMEMBERED_PIECES + 1]
        self._ids = ids[: self._bounds[-1]]

        piece_indices = dict_encoded.indices.to_numpy()[num_cached:]
        starts = bounds[piece_indices]
        counts = bounds[piece_indices + 1] - starts
        return ids[concat_ranges(starts, counts)], counts

    def _ask(self, inputs: list, pieces: bool) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=pieces, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer file, so its cache is reused across tasks."""
    return TextEncoder(path)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a byte-level tokenizer splits in any context.

    Splits occur before a space that starts a word, before punctuation that follows a letter, and on
    both sides of an isolated line feed.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    positions = 1 + np.flatnonzero(data[1:-1] <= max(PUNCTUATION_MARKS.encode()))
    prev_byte = data[positions - 1]
    curr_byte = data[positions]
    next_byte = data[positions + 1]
    starts_word = (curr_byte == SPACE) & ~_MAY_START_WHITESPACE[next_byte]
    ends_word = (
        np.isin(curr_byte, list(PUNCTUATION_MARKS.encode())) & _IS_LETTER[prev_byte]
    )
    is_isolated_lf = (
        (curr_byte == LINE_FEED)
        & ~_MAY_END_WHITESPACE[prev_byte]
        & ~_MAY_START_WHITESPACE[next_byte]
    )
    is_split_point[positions[starts_word | ends_word | is_isolated_lf]] = True
    is_split_point[positions[is_isolated_lf] + 1] = True
    return is_split_point


def _supports_word_splitting(config: dict) -> bool:
    """Check that ``_find_split_points`` is valid for a tokenizer and its tokens cover all bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(f" \n{PUNCTUATION_MARKS}")
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _concat_token_ids(sequences) -> np.ndarray:
    return np.fromiter(chain.from_iterable(sequences), np.uint32)
