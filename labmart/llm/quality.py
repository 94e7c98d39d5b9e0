"""A k-nearest neighbours classifier for document quality.

Each text is represented as a bag of hashed terms: words, word shapes and document length. Terms
are weighted by inverse document frequency (IDF) over the whole corpus, and latent semantic
analysis (Deerwester et al., 1990) projects them onto the leading singular vectors of the labelled
examples. A bounded number of example vectors is broadcast. Each task then computes the exact cosine
similarity between its documents and every example in batches, so scoring takes a single scan with
no shuffle.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.llm.frames import stratified_sample, sum_by_index
from labmart.llm.texts import (
    SCORE_DECIMAL_PLACES,
    WHITE_SPACE,
    Words,
    build_translation_table,
    counts_to_run_ids,
    concat_ranges,
    ship_package_to_workers,
    iter_slices,
    text_udf,
)
from labmart.operators.lineage import materialize

WORD_TERMS = 2_048
SHAPE_TERMS = 1_024
LENGTH_TERMS = 32
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS
SUBSPACE_ITERATIONS = 3
EXAMPLES_PER_TASK = 2_048
PRODUCTS_AT_ONCE = 2**20
EPSILON = 1e-9

_CASE_SENSITIVE_TABLE = build_translation_table(WHITE_SPACE, fold_case=False)
# Character classes for word shapes, numbered from 1. Other ASCII bytes form the last class, and
# non-ASCII bytes are class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
)
_BYTE_TO_CHAR_CLASS = np.select(
    [np.isin(range(256), list(chars.encode())) for chars in _CHAR_CLASSES]
    + [np.arange(256) < 128],
    range(1, len(_CHAR_CLASSES) + 2),
)


@dataclass(frozen=True)
class LatentSpace:
    """LSA projection: ``rarity`` holds the IDF weights, ``basis`` has one column per component."""

    rarity: np.ndarray
    basis: np.ndarray

    def weighted_terms(self, texts: pa.Array) -> np.ndarray:
        """Return sqrt(TF) * IDF, normalised so word terms and shape/length terms weigh equally."""
        weights = np.sqrt(_count_terms(texts)) * self.rarity
        return np.hstack(
            [_l2_normalize(block) for block in np.hsplit(weights, [WORD_TERMS])]
        )

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors. Texts with no words map to the zero vector."""
        return _l2_normalize(self.weighted_terms(texts) @ self.basis)


@dataclass(frozen=True)
class QualityModel:
    space: LatentSpace
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or overwrite ``output_col`` with the estimated probability that the label is 1.

        The score is the mean label of the nearest examples, weighted by cosine similarity to the
        full text. All examples tied with the k-th neighbour are included, and those with
        non-positive similarity are excluded. If no neighbour qualifies, the score falls back to
        the mean of all labels, or 0.5 if there are none. Null or blank text scores 0. The score
        depends only on ``text``, so duplicate rows get the same score.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        score_udf = text_udf(
            lambda texts: pa.array(broadcast_model.value.votes(texts)), "double"
        )
        return documents.withColumn(output_col, score_udf("text"))

    def votes(self, texts: pa.Array) -> np.ndarray:
        terms = self.space.weighted_terms(texts)
        vectors = _l2_normalize(terms @ self.space.basis)
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        if len(self.labels):
            batch_size = PRODUCTS_AT_ONCE // len(self.labels) + 1
            for start in range(0, len(vectors), batch_size):
                self._vote(
                    vectors[start : start + batch_size],
                    scores[start : start + batch_size],
                )
        return np.where(terms.any(axis=1), scores.round(SCORE_DECIMAL_PLACES), 0.0)

    def _vote(self, vectors: np.ndarray, scores: np.ndarray) -> None:
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        threshold = np.maximum(
            np.partition(similarities, kth)[:, kth, None] - EPSILON, EPSILON
        )
        row_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= threshold), len(self.labels)
        )
        weights = similarities[row_idx, neighbour_idx]
        total_weight = np.bincount(row_idx, weights, len(vectors))
        weighted_label_sum = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        np.divide(weighted_label_sum, total_weight, out=scores, where=total_weight > 0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    dimensions: int = 64,
    neighbours: int = 9,
    seed: int = 0,
) -> QualityModel:
    """Fit a model from ``labels`` (``doc_id``, ``label`` in [0, 1]) for a subset of the documents.

    IDF is computed over all documents. The latent space and the k-NN examples come from at most
    ``max_examples`` labelled documents, sampled by hash. Labels that are null, out of range or
    have no matching document are ignored, and multiple labels for one ID are averaged. If an ID
    has multiple texts, the first in code point order is used. Either input may be empty.
    """
    texts = documents.select("doc_id", "text")
    document_frequencies = _sum_over_batches(
        texts, _compute_document_frequencies, NUM_TERMS
    )
    n_documents = document_frequencies[-LENGTH_TERMS:].sum()
    idf = 1 + np.log((1 + n_documents) / (1 + document_frequencies))

    valid_labels = (
        labels.filter(F.col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    examples = materialize(
        texts.join(F.broadcast(stratified_sample(valid_labels, max_examples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(max_examples // EXAMPLES_PER_TASK + 1),
        "quality-examples",
    )
    space = _fit_latent_space(examples, idf, dimensions, seed)
    broadcast_space = documents.sparkSession.sparkContext.broadcast(space)
    embed_udf = text_udf(
        lambda texts: pa.array(list(broadcast_space.value.vectors(texts))),
        "array<double>",
    )
    table = examples.select(
        "doc_id", "label", embed_udf("text").alias("vector")
    ).toArrow()
    table = table.sort_by("doc_id")
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    shape = table.num_rows, space.basis.shape[1]
    return QualityModel(
        space, vectors.reshape(shape), table["label"].to_numpy(), neighbours
    )


def _fit_latent_space(
    examples: DataFrame, idf: np.ndarray, dimensions: int, seed: int
) -> LatentSpace:
    """Compute the term matrix's leading right singular vectors by randomised subspace iteration.

    Each task multiplies only its own rows, so the full term matrix is never collected.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, dimensions + dimensions // 4)
    )
    for _ in range(SUBSPACE_ITERATIONS):
        broadcast_space = examples.sparkSession.sparkContext.broadcast(
            LatentSpace(idf, basis)
        )

        def multiply_by_gram_matrix(
            texts: pa.Array, broadcast_space=broadcast_space
        ) -> np.ndarray:
            terms = broadcast_space.value.weighted_terms(texts)
            return (terms.T @ (terms @ broadcast_space.value.basis)).ravel()

        product = _sum_over_batches(
            examples, multiply_by_gram_matrix, basis.size
        ).reshape(basis.shape)
        basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
        # With few examples the matrix is rank-deficient, so zero out the rounding-noise components.
        basis[:, singular_values <= EPSILON * singular_values[0]] = 0
    return LatentSpace(idf, basis[:, :dimensions].copy())


def _sum_over_batches(
    df: DataFrame, part: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``part`` to each slice of ``text`` and sum the results per partition, then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                total += part(batch["text"][row_slice])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": total[nonzero_indices]}
        )

    ship_package_to_workers()
    partial_sums = df.select("text").mapInArrow(
        sum_partition, "place long, value double"
    )
    return sum_by_index(partial_sums, size)


def _compute_document_frequencies(texts: pa.Array) -> np.ndarray:
    return np.count_nonzero(_count_terms(texts), axis=0)


def _count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text.

    A word's shape encodes its length and the classes of its first and last characters. A word
    that repeats the previous word gets the reserved shape 0.
    """
    words = Words.of(texts, _CASE_SENSITIVE_TABLE)
    hashes = words.hashes()
    is_repeat = (hashes == np.roll(hashes, 1)) & (concat_ranges(0, words.counts) > 0)
    first_char_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
    last_char_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts + words.lengths - 1]]
    shapes = np.where(
        is_repeat,
        0,
        (np.minimum(words.lengths, 15) * 8 + first_char_class) * 8 + last_char_class,
    )
    row_offsets = counts_to_run_ids(words.counts) * NUM_TERMS
    non_empty_rows = np.flatnonzero(words.counts)
    length_buckets = np.log2(words.counts[non_empty_rows]).astype(np.int64)
    flat_indices = [
        row_offsets + (hashes % WORD_TERMS).view(np.int64),
        row_offsets + WORD_TERMS + shapes,
        non_empty_rows * NUM_TERMS + WORD_TERMS + SHAPE_TERMS + length_buckets,
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS
    ).reshape(-1, NUM_TERMS)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), EPSILON)[:, None]
    )
