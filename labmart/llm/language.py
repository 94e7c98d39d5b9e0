"""Language identification using averaged subword embeddings (Joulin et al., 2016).

A text is represented as the mean of its hashed subword embeddings, and a linear layer with softmax
maps that to a probability per language. Both are trained with stochastic gradient descent on a
bounded sample of full texts, using parameter averaging across tasks (Zinkevich et al., 2010). A
holdout split of the sample is used to calibrate the probabilities and choose the rejection
thresholds. Inference is a single scan with no shuffle.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmart.llm.frames import stratified_sample, get_unused_column_name, sum_by_index
from labmart.llm.subwords import NUM_BUCKETS, NO_SUBWORD, Subwords
from labmart.llm.texts import SCORE_DECIMAL_PLACES, ship_package_to_workers, text_udf
from labmart.operators.lineage import materialize

UNDETERMINED_LANGUAGE = "und"
CROP_LENGTHS = (4, 8, 16, 32, 64, 256)
HOLDOUT_INTERVAL = 6
NUM_CALIBRATION_CROPS = 3
BYTES_PER_TASK = 4 * 1024**2
BATCH_SIZE = 16
MIN_TRAINING_STEPS = 1_500


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with length-dependent calibration and rejection thresholds.

    The logits for a text with n subwords are scaled by ``sharpness * n / (n + half_trust)``. A
    prediction is rejected if its probability is below ``min_score``, or if its vocabulary coverage
    (the fraction of subwords ``seen`` in training) is below ``min_familiarity``.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Classify each full ``text``, adding ``lang_pred``, its probability ``score`` and ``rejected``.

        Existing columns with those names are overwritten. Rejected rows still report the most likely
        language, with ties broken by code point order. Texts that are null or contain no letters are
        rejected as ``und`` with score 0, as are all texts if the model had no training data.
        Predictions depend only on the text, so duplicate rows get the same result.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        predict_udf = text_udf(
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, score double, rejected boolean",
        )
        pred_col = get_unused_column_name(documents, "prediction")
        fields = {
            field: F.col(pred_col)[field]
            for field in ("lang_pred", "score", "rejected")
        }
        return (
            documents.withColumn(pred_col, predict_udf("text"))
            .withColumns(fields)
            .drop(pred_col)
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        subwords = Subwords(texts)
        probabilities, vocab_coverage = self.assess(subwords.sums(self.table))
        is_scorable = subwords.has_letter & self.seen.any()
        score = np.where(
            is_scorable, probabilities.max(axis=1).round(SCORE_DECIMAL_PLACES), 0.0
        )
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        fields = {
            "lang_pred": pa.array(
                np.where(is_scorable, predictions, UNDETERMINED_LANGUAGE), pa.string()
            ),
            "score": score,
            "rejected": (score < self.min_score)
            | (vocab_coverage < self.min_familiarity),
        }
        return pa.record_batch(fields).to_struct_array()

    @cached_property
    def table(self) -> np.ndarray:
        """Per-bucket lookup table of a non-padding flag, a seen-in-training flag and the embedding.

        Averaging commutes with the linear layer, so the layer is applied up front unless it would
        widen the table.
        """
        should_project = self.output.shape[1] <= self.output.shape[0]
        vectors = self.embeddings @ self.output if should_project else self.embeddings
        return np.column_stack(
            [np.arange(NUM_BUCKETS) != NO_SUBWORD, self.seen, vectors]
        )

    def assess(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute calibrated probabilities and vocabulary coverage from per-text ``table`` sums."""
        num_subwords = np.maximum(sums[:, :1], 1)
        means = sums[:, 2:] / num_subwords
        logits = means if means.shape[1] == len(self.languages) else means @ self.output
        logit_scale = self.sharpness * num_subwords / (num_subwords + self.half_trust)
        return _softmax(logits * logit_scale), sums[:, 1] / num_subwords[:, 0]


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 8_000,
    dimensions: int = 16,
    epochs: int = 1,
    learning_rate: float = 0.3,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Uses a hash-based sample of at most ``max_examples`` distinct texts, with equal language quotas.
    The rejection threshold is tuned so that accepted holdout predictions reach ``precision``. Rows
    with a null language or no letters are ignored, and the input may be empty.
    """
    examples = _sample_examples(documents, max_examples)
    bytes_by_lang = dict(
        examples.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    )
    languages = sorted(bytes_by_lang) or [UNDETERMINED_LANGUAGE]
    initial_weights = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (dimensions, len(languages))
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text_hash", "ascending"), ("lang", "ascending")])
        subwords = Subwords(shard["text"])
        labels = _encode_labels(shard["lang"], languages)
        trained_params = _train_sgd(
            subwords, labels, initial_weights, epochs, learning_rate, seed
        )
        flat_params = np.concatenate(
            [param.ravel() for param in (subwords.present(), *trained_params)]
        )
        nonzero_idx = np.flatnonzero(flat_params)
        return pa.table({"place": nonzero_idx, "value": flat_params[nonzero_idx]})

    ship_package_to_workers()
    num_tasks = sum(bytes_by_lang.values()) // BYTES_PER_TASK + 1
    train_df = examples.filter(~F.col("held_back")).withColumn(
        "task", F.pmod("text_hash", num_tasks)
    )
    shard_params = train_df.groupBy("task").applyInArrow(
        train_shard, "place long, value float"
    )
    param_sums = sum_by_index(
        shard_params, NUM_BUCKETS * (1 + dimensions) + initial_weights.size
    )
    avg_params = (
        param_sums / max(train_df.select("task").distinct().count(), 1)
    ).astype(np.float32)
    seen, embeddings, weights = np.split(
        avg_params, [NUM_BUCKETS, len(avg_params) - initial_weights.size]
    )
    model = LanguageModel(
        languages,
        embeddings.reshape(NUM_BUCKETS, dimensions),
        weights.reshape(initial_weights.shape),
        seen > 0,
    )
    return _calibrate(model, examples.filter("held_back"), precision)


def _sample_examples(documents: DataFrame, limit: int) -> DataFrame:
    """Materialize a sample of full texts, marking every ``HOLDOUT_INTERVAL``-th per language as holdout."""
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", F.xxhash64("text").alias("text_hash"), "text")
    keys = materialize(labelled.drop("text").distinct(), "labelled-texts")
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
    sampled_keys = stratified_sample(keys, limit, strata=["lang"])
    sampled_keys = sampled_keys.withColumn("held_back", row_num % HOLDOUT_INTERVAL == 0)
    examples = labelled.join(F.broadcast(sampled_keys), keys.columns).distinct()
    return materialize(examples, "language-examples")


def _train_sgd(
    subwords: Subwords,
    labels: np.ndarray,
    weights: np.ndarray,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with mini-batch SGD and return the embeddings and output weights.

    Each step uses crops of random length and position, so the model learns short texts as well as
    long ones. The crops in one epoch add up to the total character count of the texts.
    """
    rng = np.random.default_rng(seed)
    weights = weights.astype(np.float32)
    embeddings = np.zeros((NUM_BUCKETS, len(weights)), np.float32)
    dim_idx = np.arange(len(weights))
    num_steps = max(
        int(epochs * subwords.offsets[-1] / BATCH_SIZE / np.mean(CROP_LENGTHS)),
        MIN_TRAINING_STEPS,
    )
    for step in range(num_steps):
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        buckets = subwords.views(
            batch_idx, rng.random(BATCH_SIZE), rng.choice(CROP_LENGTHS)
        )
        is_subword = buckets != NO_SUBWORD
        num_subwords = np.maximum(is_subword.sum(axis=1, keepdims=True), 1).astype(
            np.float32
        )
        means = (
            np.ones(buckets.shape[1], np.float32)
            @ embeddings.take(buckets, axis=0)
            / num_subwords
        )
        logit_grad = _softmax(means @ weights)
        logit_grad[np.arange(BATCH_SIZE), labels[batch_idx]] -= 1
        logit_grad *= learning_rate * (1 - step / num_steps)
        flat_idx = buckets[is_subword][:, None] * len(dim_idx) + dim_idx
        embedding_grad = np.repeat(
            logit_grad @ weights.T / num_subwords, is_subword.sum(axis=1), axis=0
        )
        np.subtract.at(embeddings.reshape(-1), flat_idx.ravel(), embedding_grad.ravel())
        weights -= means.T @ logit_grad / BATCH_SIZE
    return embeddings, weights


def _calibrate(
    model: LanguageModel, holdout_df: DataFrame, precision: float
) -> LanguageModel:
    """Fit maximum-likelihood logit scaling, then rejection thresholds, on holdout texts and crops."""
    broadcast_table = holdout_df.sparkSession.sparkContext.broadcast(model.table)
    # Space the crops across each text so that one foreign-language quotation cannot affect them all.
    crop_lengths = CROP_LENGTHS * NUM_CALIBRATION_CROPS
    crop_specs = list(
        zip(np.linspace(0, 1, len(crop_lengths), endpoint=False), crop_lengths)
    )

    def sum_text_and_crop_features(texts: pa.Array) -> pa.Array:
        subwords = Subwords(texts)
        row_idx = np.arange(len(texts))
        crops = (
            broadcast_table.value[subwords.views(row_idx, rel_pos, length)]
            for rel_pos, length in crop_specs
        )
        sums = [
            subwords.sums(broadcast_table.value),
            *(crop.sum(axis=1) for crop in crops),
        ]
        return pa.array(list(np.hstack(sums)))

    sums_expr = text_udf(sum_text_and_crop_features, "array<double>")("text").alias(
        "sums"
    )
    features = (
        holdout_df.select("text_hash", "lang", sums_expr).toArrow().sort_by("text_hash")
    )
    if not features.num_rows:
        return model
    labels = _encode_labels(features["lang"], model.languages).repeat(
        1 + len(crop_lengths)
    )
    sums = (
        features["sums"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        probabilities, _ = candidate.assess(sums)
        return np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).sum()

    param_grid = product(np.geomspace(0.25, 16, 13), np.geomspace(1, 1_024, 11))
    candidates = (
        replace(model, sharpness=scale, half_trust=shrinkage)
        for scale, shrinkage in param_grid
    )
    model = max(candidates, key=log_likelihood)

    probabilities, vocab_coverage = model.assess(sums)
    confidence_order = np.argsort(-probabilities.max(axis=1))
    is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    cutoff_idx = confidence_order[
        is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
    ]
    min_score = probabilities[cutoff_idx].max(axis=1).min(initial=1.0)
    # Use the midpoint of the median holdout coverage and an unseen script's coverage from hash collisions.
    min_coverage = (np.median(vocab_coverage) + model.seen.mean()) / 2
    return replace(model, min_score=max(min_score, 0.5), min_familiarity=min_coverage)


def _encode_labels(labels: pa.ChunkedArray, languages: list[str]) -> np.ndarray:
    return pc.index_in(labels, pa.array(languages)).to_numpy()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
