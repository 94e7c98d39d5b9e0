"""Hashed character n-gram features for language identification."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from labmart.llm.texts import SPACE, counts_to_offsets

BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
MAX_NGRAM_LENGTH = 4
NO_SUBWORD = 0
POSITIONS_AT_ONCE = 32_768


class Subwords:
    """A batch of texts, lowercased and concatenated, with a single space around every word.

    Any character other than a letter or combining mark is a word separator. Up to
    ``MAX_NGRAM_LENGTH`` subwords start at each position: the n-grams that contain a letter or mark
    and have no interior spaces.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        strings = [f" {text or ''}" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        starts = counts_to_offsets(np.array([len(text) for text in strings]))[:-1]
        fold_table, is_letter = _build_char_tables()
        self.has_letter = np.logical_or.reduceat(is_letter.take(code_points), starts)
        code_points = np.append(fold_table.take(code_points), np.uint32(SPACE))
        in_word = code_points != SPACE
        keep_mask = in_word[:-1] | in_word[1:]
        self.offsets = counts_to_offsets(
            np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )
        self._points = np.concatenate(
            [code_points[:-1][keep_mask], np.full(MAX_NGRAM_LENGTH, SPACE, np.uint32)]
        )

    def views(
        self, text_indices: np.ndarray, start_fraction: np.ndarray | float, size: int
    ) -> np.ndarray:
        """Return the n-gram buckets for a window of ``size`` positions in each selected text.

        The window starts at ``start_fraction`` of the text's length and wraps around at its end.
        """
        starts = self.offsets[text_indices]
        lengths = self.offsets[text_indices + 1] - self.offsets[text_indices]
        relative_positions = (start_fraction * lengths).astype(np.int64)[
            :, None
        ] + np.arange(size)
        positions = (
            starts[:, None] + relative_positions % np.maximum(lengths, 1)[:, None]
        )
        return np.hstack(
            _hash_ngrams(
                [self._points[positions + shift] for shift in range(MAX_NGRAM_LENGTH)]
            )
        )

    def present(self) -> np.ndarray:
        """Return a boolean mask of the buckets that at least one subword hashes to."""
        is_present = np.zeros(NUM_BUCKETS, bool)
        for _, buckets in self._stretches():
            is_present[buckets] = True
        is_present[NO_SUBWORD] = False
        return is_present

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each text, sum the rows of ``table`` indexed by its subword buckets."""
        totals = np.zeros((len(self.has_letter), table.shape[1]))
        for start, buckets in self._stretches():
            position_sums = table.take(buckets[0], axis=0)
            for ngram_buckets in buckets[1:]:
                position_sums += table.take(ngram_buckets, axis=0)
            bounds = self.offsets.clip(start, start + len(position_sums)) - start
            text_indices = np.flatnonzero(np.diff(bounds))
            totals[text_indices] += np.add.reduceat(
                position_sums, bounds[text_indices], dtype=np.float64
            )
        return totals

    def _stretches(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, self.offsets[-1], POSITIONS_AT_ONCE):
            stop = min(start + POSITIONS_AT_ONCE, self.offsets[-1])
            shifted_chars = [
                self._points[start + shift : stop + shift]
                for shift in range(MAX_NGRAM_LENGTH)
            ]
            yield start, _hash_ngrams(shifted_chars)


def _hash_ngrams(shifted_chars: list[np.ndarray]) -> np.ndarray:
    """Hash n-grams to buckets. ``shifted_chars[i]`` holds character ``i`` of each n-gram."""
    buckets = np.empty((MAX_NGRAM_LENGTH, *shifted_chars[0].shape), np.uint32)
    rolling_hash = np.ones(shifted_chars[0].shape, np.uint32)
    is_valid = shifted_chars[0] != SPACE
    for shift, characters in enumerate(shifted_chars):
        rolling_hash = (rolling_hash ^ characters) * np.uint32(0x9E3779B1)
        np.multiply(
            np.maximum(rolling_hash >> (32 - BUCKET_BITS), 1),
            is_valid,
            out=buckets[shift],
        )
        is_valid = is_valid & (characters != SPACE) if shift else True
    return buckets


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (space for separators) and a letter flag."""
    fold_table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    is_letter = np.zeros(len(fold_table), bool)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(fold_table))))
    ):
        if category[0] in "LM":
            fold_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category[0] == "L",
            )
    return fold_table, is_letter
