"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words selected by a fixed mask and skips the rest, so it tolerates substitutions
that break every contiguous n-gram of the same weight. Benchmark seeds are joined to document seeds,
and each hit is verified by comparing the surrounding words position by position.

Almost no corpus seeds have a match. A bounded-size Bloom filter of the benchmark seeds drops them
map-side, so the join receives little more than the true hits. The join is salted to handle skew
from passages that are quoted throughout the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.llm.findings import join_findings
from labmart.llm.frames import (
    document_key,
    skew_join_many,
    merge_intervals,
    get_unused_column_name,
)
from labmart.llm.texts import (
    WHITE_SPACE,
    Words,
    build_translation_table,
    combine_hashes,
    counts_to_offsets,
    ship_package_to_workers,
    iter_slices,
)
from labmart.operators.lineage import materialize

FILTER_BITS_PER_SEED = 128
MAX_FILTER_BITS = 2**28

_ALPHANUMERIC_TABLE = build_translation_table(
    WHITE_SPACE + string.punctuation.encode(), fold_case=True
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and seed masks, validated to guarantee that every overlap is detected.

    Two texts overlap where ``window`` aligned words match with at most ``substitutions`` mismatches.
    In a mask, ``#`` marks a hashed word and ``-`` marks a skipped word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in mask_offsets}
            for mask_offsets in self.places
            for shift in range(self.window - mask_offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks would miss substitutions at positions {mismatches}."
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed in a window containing it."""
        return self.window - 1 - min(mask_offsets[-1] for mask_offsets in self.places)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Annotate each document with its overlaps against ``benchmark`` (``item_id``, ``text``).

    Text is tokenized into lowercase alphanumeric words, with each Chinese or Japanese character
    counted as a word, so matching ignores case, punctuation and whitespace. By default, an overlap
    is 11 matching words out of 13 aligned words. Items with fewer words must match in full, and
    items shorter than every mask are too short to indicate contamination and never match.

    Returns every row with ``contaminated``, ``overlap_words``, ``overlap_spans`` (zero-based word
    offsets, end exclusive) and the smallest overlapping ``item_id``, overwriting existing columns
    with those names. Null and empty texts on either side never match. Each row's result depends
    only on its text, even with null or duplicate IDs. An empty benchmark flags no rows.
    """
    overlaps = _find_overlaps(documents, benchmark, family)
    overlaps = overlaps.toDF("document", "overlap_spans", "overlap_words", "item_id")
    return join_findings(documents, overlaps).withColumns(
        {
            "contaminated": F.col("overlap_spans").isNotNull(),
            "overlap_words": F.coalesce("overlap_words", F.lit(0)),
            "overlap_spans": F.coalesce("overlap_spans", F.array()),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    covered_col = get_unused_column_name(documents, "covered")
    overlaps = _find_overlaps(documents, benchmark, family)
    coverage = overlaps.select("document", F.col("covered").alias(covered_col))
    return (
        join_findings(documents, coverage)
        .filter(F.col(covered_col).isNull())
        .drop(covered_col)
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return a materialized table of merged overlap spans for each contaminated document."""
    min_matches = F.least("n_words", F.lit(family.window - family.substitutions))
    # Deduplicate passages shared across items so that a common template does not fan out the join.
    benchmark_seeds = materialize(
        _extract_seeds(
            benchmark.select(F.col("item_id").alias("owner"), "text"), family
        )
        .groupBy("seed", F.col("around").alias("expected"), min_matches.alias("needed"))
        .agg(F.min("owner").alias("item_id")),
        "benchmark-seeds",
    )
    keyed_texts = documents.select(document_key().alias("owner"), "text")
    training_seeds = _extract_seeds(
        keyed_texts, family, _build_bloom_filter(benchmark_seeds)
    )
    hits = skew_join_many(training_seeds, benchmark_seeds, "seed")
    overlaps = merge_intervals(_verify_hits(hits, family), "document", "item_id")
    return materialize(overlaps, "overlaps")


def _verify_hits(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the spans around each seed hit that have enough matching words within one window."""
    matches = F.zip_with(
        "around", "expected", lambda actual, expected: actual == expected
    )
    context_start = F.col("position") - family.lead
    match_positions = F.array_compact(
        F.transform(matches, lambda is_match, i: F.when(is_match, context_start + i))
    )
    candidate_spans = F.transform(
        "equal_at",
        lambda start, index: F.struct(
            start.alias("start"),
            (F.get("equal_at", index + F.col("needed") - 1) + 1).alias("end"),
        ),
    )
    valid_spans = F.filter(
        candidate_spans, lambda span: span["end"] - span["start"] <= family.window
    )
    return hits.withColumn("equal_at", match_positions).select(
        F.col("owner").alias("document"), "item_id", F.inline(valid_spans)
    )


def _extract_seeds(
    keyed_texts: DataFrame, family: SeedFamily, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract the seeds of each ``owner``'s text, with their context word hashes in ``around``."""
    context_offsets = np.arange(-family.lead, family.window)

    def extract_batch_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _tokenize_words(batch["text"])
        hashes = words.hashes()
        offsets = counts_to_offsets(words.counts)
        for mask_offsets in family.places:
            seeds = combine_hashes(hashes, mask_offsets).view(np.int64)
            seed_idx = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter.value)
            )
            row_idx = np.searchsorted(offsets, seed_idx, "right") - 1
            within_text = seed_idx + mask_offsets[-1] < offsets[row_idx + 1]
            seed_idx = seed_idx[within_text]
            row_idx = row_idx[within_text]
            context_idx = seed_idx[:, None] + context_offsets
            out_of_bounds = (context_idx < offsets[row_idx, None]) | (
                context_idx >= offsets[row_idx + 1, None]
            )
            context_hashes = hashes.view(np.int64).take(
                context_idx.ravel(), mode="clip"
            )
            list_offsets = pa.array(
                np.arange(len(seed_idx) + 1) * len(context_offsets), pa.int32()
            )
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(row_idx),
                    "n_words": words.counts[row_idx].astype(np.int32),
                    "position": (seed_idx - offsets[row_idx]).astype(np.int32),
                    "seed": seeds[seed_idx],
                    "around": pa.ListArray.from_arrays(
                        list_offsets,
                        pa.array(context_hashes, mask=out_of_bounds.ravel()),
                    ),
                }
            )

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield from (
                    result
                    for result in extract_batch_seeds(batch[row_slice])
                    if result.num_rows
                )

    ship_package_to_workers()
    owner_type = keyed_texts.schema["owner"].dataType.simpleString()
    return keyed_texts.mapInArrow(
        extract_partition_seeds,
        f"owner {owner_type}, n_words int, position int, seed long, around array<long>",
    )


def _tokenize_words(texts: pa.Array) -> Words:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS_PATTERN, r" \1 ")
    return Words.of(texts, _ALPHANUMERIC_TABLE)


def _build_bloom_filter(benchmark_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter that sets one bit for each 32-bit half of a seed.

    The filter's size is capped, so its false positive rate rises as it saturates.
    """
    num_bits = min(
        1 << (FILTER_BITS_PER_SEED * (benchmark_seeds.count() + 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    seed_halves = F.array("seed", F.shiftright("seed", 32))
    bit_index = F.col("half").bitwiseAND(num_bits - 1)
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_cells = (
        benchmark_seeds.select(F.explode(seed_halves).alias("half"))
        .groupBy(F.shiftright(bit_index, 6).alias("cell"))
        .agg(F.bit_or(bitmask).alias("flags"))
        .toArrow()
    )
    cells = np.zeros(num_bits // 64, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["flags"].to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        return (cells[(hashes >> 6) & (len(cells) - 1)] >> (hashes & 63)) & 1 == 1

    candidate_idx = np.flatnonzero(is_bit_set(seeds))
    return candidate_idx[is_bit_set(seeds[candidate_idx] >> 32)]
