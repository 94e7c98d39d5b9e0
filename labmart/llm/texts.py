"""Executor-side text utilities: size-bounded Arrow batch slicing and NumPy word tokenization."""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 512 * 1024
MAX_SLICE_ROWS = 1_024
SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()

# Floating-point sums vary slightly with a text's position in its batch. Rounding scores masks this.
SCORE_DECIMAL_PLACES = 9

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def ship_package_to_workers() -> None:
    """Add the driver's labmart path to the workers' ``PYTHONPATH``, in case it is not installed."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[2])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def iter_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of whole texts within both limits. An oversized text gets its own slice."""
    offsets = counts_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF applying ``function`` to slices of a text column and any other columns."""
    ship_package_to_workers()

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Combine the hashes at ``offsets`` from each position into one, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= np.uint64(0x9E3779B97F4A7C15 + 2 * offset)
        combined += padded[offset : offset + len(hashes)]
    return combined


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offset, treating nulls as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's start and length in ``data``, and each text's word count."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array, table: bytes) -> "Words":
        """Translate texts with a table from ``build_translation_table``, then split on spaces."""
        raw_bytes, offsets = to_utf8_buffer(texts)
        translated = (
            np.insert(raw_bytes, offsets[:-1], SPACE).tobytes().translate(table)
        )
        data = np.frombuffer(translated + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        return Words(data, starts, boundaries[1::2] - starts, counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = chunks[self.starts[word_indices] + byte_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(tail_chunks) + byte_offsets.view(np.uint64)),
        )
        return splitmix64(hashes + self.lengths.view(np.uint64))
