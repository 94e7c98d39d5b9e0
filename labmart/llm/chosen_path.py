"""Executor-side steps of the Chosen Path join: shingling, branching and per-node comparison.

The trees follow Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).
Each set is represented by its MinHash signature. A node samples MinHash positions at random and
routes each set to one child per position, keyed by the set's hash value at that position. It
samples 1 / threshold positions on average, so two sets at the threshold share one child on average,
while less similar sets share none after a few levels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa

from labmart.llm.texts import (
    WHITE_SPACE,
    Words,
    build_translation_table,
    combine_hashes,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    splitmix64,
    iter_slices,
)

NUM_MINHASHES = 128
SHINGLE_BATCH_SIZE = 1_024

_LOWERCASE_TABLE = build_translation_table(WHITE_SPACE, fold_case=True)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``threshold``. Nodes branch ``levels`` levels at a time, at most ``descents`` times. The number
    of trees is chosen so that a pair exactly at the threshold shares a node at the maximum depth
    with probability at least ``recall``. Most nodes are small after one descent, where the default
    false negative rate is at most 1 in 5,000 for such a pair, and far lower for more similar pairs.
    A node counts as small with up to ``capacity`` short documents, or fewer long ones.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    levels: int = 4
    descents: int = 3
    capacity: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1).")
        if min(self.shingle_words, self.levels, self.descents, self.capacity) < 1:
            raise ValueError(
                "shingle_words, levels, descents and capacity must be at least 1."
            )

    @property
    def trees(self) -> int:
        max_depth = self.levels * self.descents
        return next(
            n
            for n in count(1)
            if self.found(self.threshold, max_depth, n) >= self.recall
        )

    def found(self, similarity: float, depth: int, trees: int) -> float:
        """Return the probability that two sets share a node at ``depth`` in at least one tree."""
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [comb(NUM_MINHASHES, k) for k in range(NUM_MINHASHES + 1)], float
        )
        match_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (NUM_MINHASHES - match_counts)
        )
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(len(match_counts))
        for _ in range(depth):
            branch_miss_prob = 1 - match_counts / NUM_MINHASHES * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return float(1 - match_pmf @ miss_prob**trees)

    def random_numbers(self, size: int, purpose: int) -> np.ndarray:
        start = splitmix64(np.array([2 * self.seed + purpose + 1], np.uint64))
        return splitmix64(start + np.arange(size, dtype=np.uint64))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for row_slice in iter_slices(texts):
            words = Words.of(texts[row_slice], _LOWERCASE_TABLE)
            word_hashes = words.hashes()
            shingles = splitmix64(
                combine_hashes(word_hashes, [*range(self.shingle_words)])
            )
            for start, word_count in zip(
                counts_to_offsets(words.counts).tolist(), words.counts.tolist()
            ):
                doc_hashes = word_hashes[start : start + word_count]
                if word_count >= self.shingle_words:
                    sorted_shingles = np.sort(
                        shingles[start : start + word_count - self.shingle_words + 1]
                    )
                    yield sorted_shingles[
                        np.concatenate(
                            [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                        )
                    ]
                else:
                    yield (
                        splitmix64(combine_hashes(doc_hashes, [*range(word_count)])[:1])
                        if word_count
                        else doc_hashes
                    )

    def descend(
        self, sets: list[np.ndarray], nodes: np.ndarray, node_counts: np.ndarray
    ) -> pa.Array:
        """Return the nodes each set reaches ``levels`` levels below its current nodes.

        ``nodes`` is a flat array, and ``node_counts`` gives the number of nodes for each set.
        """
        signatures = self._minwise_tokens(sets)
        set_indices = counts_to_run_ids(node_counts)
        for _ in range(self.levels):
            branch_counts = (1 / self.threshold + (nodes >> 11) / 2.0**53).astype(
                np.int64
            )
            branches = splitmix64(
                np.repeat(nodes, branch_counts)
                + concat_ranges(1, branch_counts).view(np.uint64)
            )
            set_indices = np.repeat(set_indices, branch_counts)
            nodes = splitmix64(
                branches + signatures[set_indices, branches % NUM_MINHASHES]
            )
        offsets = counts_to_offsets(np.bincount(set_indices, minlength=len(sets)))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), nodes.view(np.int64)
        )

    def _minwise_tokens(self, sets: list[np.ndarray]) -> np.ndarray:
        # Shingles are already hashed, so an odd multiplier is a good enough permutation.
        multipliers = (self.random_numbers(NUM_MINHASHES, purpose=1) | 1).astype(
            np.uint32
        )[:, None]
        signatures = np.full((len(sets), NUM_MINHASHES), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + SHINGLE_BATCH_SIZE]
                permuted = multipliers * batch.astype(np.uint32)
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures

    def classes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Label each set with the lowest index in its connected component. Sets must be non-empty.

        Every pair is compared by exact Jaccard similarity, unless already known to be connected.
        """
        threshold_ratio = Fraction(self.threshold).limit_denominator(10_000)
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, term_ids = np.unique(np.concatenate(sets), return_inverse=True)
        term_ids_by_set = np.split(term_ids, counts_to_offsets(sizes)[1:-1])
        in_current_set = np.zeros(len(vocabulary), bool)
        labels, unvisited, frontier = np.arange(len(sets)), np.arange(len(sets)), []
        while len(unvisited) > (0 if frontier else 1):
            current = frontier.pop() if frontier else unvisited[0]
            in_current_set[term_ids_by_set[current]] = True
            starts = counts_to_offsets(sizes[unvisited])[:-1]
            intersection = np.add.reduceat(
                in_current_set[term_ids], starts, dtype=np.int64
            )
            in_current_set[term_ids_by_set[current]] = False
            union = sizes[current] + sizes[unvisited] - intersection
            is_match = (
                intersection * threshold_ratio.denominator
                >= union * threshold_ratio.numerator
            )
            if is_match.any():
                labels[unvisited[is_match]] = labels[current]
                frontier += [
                    neighbour
                    for neighbour in unvisited[is_match]
                    if neighbour != current
                ]
                term_ids, unvisited = (
                    term_ids[np.repeat(~is_match, sizes[unvisited])],
                    unvisited[~is_match],
                )
        return labels
