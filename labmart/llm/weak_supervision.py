"""Train a classifier from labelers of unknown reliability (Raykar et al., 2010).

A logistic model maps a span's features to prior odds. Each labeler has a reliability, the
probability that its vote is correct, and each vote scales the odds accordingly. Expectation-
maximisation (EM) alternates between computing span posteriors and fitting the reliabilities and
feature weights to those posteriors.

Spans with identical evidence are pre-aggregated into counts. Each iteration runs one aggregation
over those counts and collects one row per parameter, so the result size is bounded.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmart.operators.lineage import materialize

NUM_FEATURES = 4_096
# Prior on labeler reliability, expressed as an accuracy over a number of pseudo-votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 50
RELIABILITY_RANGE = 0.6, 0.98
# Cap the feature log odds so two reliable votes can outweigh them, even for common span types.
MAX_FEATURE_LOG_ODDS = 2.0
L2_PENALTY = 2.0
TOLERANCE = 0.01


@dataclass(frozen=True)
class SpanClassifier:
    """Model parameters: one reliability per labeler (in vote order) and one weight per feature."""

    reliabilities: list[float]
    weights: list[float]

    def probability(self) -> Column:
        """Return the probability that a span is true given ``features`` and ``votes`` (1/-1/0)."""
        vote_weights = _array_literal(
            [math.log(p / (1 - p)) for p in self.reliabilities]
        )
        vote_log_odds = _array_sum(
            F.zip_with("votes", vote_weights, lambda vote, weight: vote * weight)
        )
        limit = F.lit(MAX_FEATURE_LOG_ODDS)
        return _sigmoid(
            F.greatest(F.least(self.feature_log_odds(), limit), -limit) + vote_log_odds
        )

    def feature_log_odds(self) -> Column:
        weights = _array_literal(self.weights)
        return _array_sum(F.transform("features", lambda feature: weights[feature]))


def hash_features(*features: Column) -> Column:
    """Map feature values to weight indices using the hashing trick."""
    hashes = (
        F.xxhash64(F.lit(position), feature)
        for position, feature in enumerate(features)
    )
    return F.array(
        *(F.pmod(hashed, F.lit(NUM_FEATURES)).cast("int") for hashed in hashes)
    )


def fit_span_classifier(
    spans: DataFrame, labelers: int, iterations: int = 12
) -> SpanClassifier:
    """Fit a classifier on ``votes`` and ``features``, treating ``certain`` rows as known positives.

    Rows where all labelers abstain are ignored. Empty input yields the prior reliabilities.
    """
    has_vote = F.exists("votes", lambda vote: vote != 0)
    evidence = materialize(
        spans.filter(has_vote).groupBy("certain", "votes", "features").count(),
        "evidence",
    )
    model = SpanClassifier([PRIOR_RELIABILITY] * labelers, [0.0] * NUM_FEATURES)
    for _ in range(iterations):
        previous = model
        model = _maximization_step(model, _expectation_step(evidence, model))
        pairs = zip(
            previous.reliabilities + previous.weights,
            model.reliabilities + model.weights,
        )
        if all(abs(old - new) < TOLERANCE for old, new in pairs):
            break
    return model


def _expectation_step(
    evidence: DataFrame, model: SpanClassifier
) -> dict[int, tuple[float, float]]:
    """Compute two statistics per parameter, with labelers indexed after the features.

    For a feature, these are the gradient of the expected log-likelihood and a curvature bound.
    For a labeler, they are the expected number of correct votes and the total number of votes.
    """
    posterior, count = F.col("truth"), F.col("count")

    def build_term(parameter: Column, first: Column, second: Column) -> Column:
        weighted_stats = (first * count).alias("first"), (second * count).cast(
            "double"
        ).alias("second")
        return F.struct(parameter.alias("parameter"), *weighted_stats)

    def build_labeler_term(vote: Column, index: Column) -> Column:
        return build_term(
            index + NUM_FEATURES, vote * posterior + (vote < 0).cast("int"), F.abs(vote)
        )

    def build_feature_term(feature: Column) -> Column:
        return build_term(feature, posterior - F.col("prior"), F.size("features") / 4)

    probabilities = {
        "truth": F.when(F.col("certain"), 1.0).otherwise(model.probability()),
        "prior": _sigmoid(model.feature_log_odds()),
    }
    terms = F.concat(
        F.transform("features", build_feature_term),
        F.transform("votes", build_labeler_term),
    )
    grouped = (
        evidence.withColumns(probabilities).select(F.inline(terms)).groupBy("parameter")
    )
    return {row[0]: row[1:] for row in grouped.sum("first", "second").collect()}


def _maximization_step(
    model: SpanClassifier, stats: dict[int, tuple[float, float]]
) -> SpanClassifier:
    """Update the parameters, rounding to six decimals so summation order does not affect them."""
    min_reliability, max_reliability = RELIABILITY_RANGE
    reliabilities, weights = [], []
    for index in range(len(model.reliabilities)):
        correct_votes, total_votes = stats.get(NUM_FEATURES + index, (0, 0))
        accuracy = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            total_votes + PRIOR_VOTES
        )
        reliabilities.append(
            round(min(max(accuracy, min_reliability), max_reliability), 6)
        )
    for feature, weight in enumerate(model.weights):
        gradient, curvature = stats.get(feature, (0, 0))
        step = (gradient - L2_PENALTY * weight) / (curvature + L2_PENALTY)
        weights.append(round(weight + step, 6))
    return SpanClassifier(reliabilities, weights)


def _array_literal(values: list[float]) -> Column:
    """Build a constant array from a single JSON string instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
