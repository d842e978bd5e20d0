"""Weak supervision: train a classifier from the votes of noisy labelers, without ground truth.

The label model follows data programming (Ratner et al., 2016): each labeler has its own accuracy when it
votes, and an abstention carries no information. Expectation-maximisation estimates these reliabilities
from the agreement between labelers. The posteriors then serve as soft labels for a logistic regression
on hashed features, which can pick up signals that no labeler covers.

Spark aggregates over all examples. Only counts per vote pattern and per hashed feature reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.llm.expressions import collection_literal

# Prior for each labeler: a pseudo-count of votes, and the fraction of them assumed correct.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 20, 0.8
# A reliability below 0.5 would give a labeler a negative weight, which could swap the two classes.
_LEAST_RELIABLE, _MOST_RELIABLE = 0.55, 0.99
# Pseudo-count of neutral examples per feature, which keeps the weights of rare features near zero.
_PRIOR_EXAMPLES = 10


def log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _scalar_sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


def sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(logit / 2)


def estimate_reliabilities(
    pattern_counts: Mapping[Sequence[int], int], num_labelers: int, max_iter: int = 200
) -> list[float]:
    """Estimate each labeler's accuracy from the number of examples with each pattern of votes (1, -1 or 0).

    A labeler that never overlaps with another keeps its prior, since nothing confirms or contradicts it.
    """
    reliabilities = [_PRIOR_RELIABILITY] * num_labelers
    for _ in range(max_iter):
        weights = list(map(log_odds, reliabilities))
        correct, totals = [_PRIOR_VOTES * _PRIOR_RELIABILITY] * num_labelers, [
            _PRIOR_VOTES
        ] * num_labelers
        for votes, count in pattern_counts.items():
            logit = sum(vote * weight for vote, weight in zip(votes, weights))
            for labeler, vote in enumerate(votes):
                if vote:
                    correct[labeler] += count * _scalar_sigmoid(vote * logit)
                    totals[labeler] += count
        previous = reliabilities
        reliabilities = [
            min(max(hits / total, _LEAST_RELIABLE), _MOST_RELIABLE)
            for hits, total in zip(correct, totals)
        ]
        if math.dist(previous, reliabilities) < 1e-5:
            break
    return reliabilities


def vote_odds(votes: Column, weights: Column) -> Column:
    """Return the label model's log odds. ``weights`` are the log odds of the labelers' reliabilities."""
    return _array_sum(F.zip_with(votes, weights, lambda vote, weight: vote * weight))


def feature_log_odds(features: Column, weights: Sequence[float]) -> Column:
    """Return the classifier's log odds for an array of feature indices. Weights are rounded to three decimals."""
    scaled_weights = collection_literal(
        [round(1000 * weight) for weight in weights], "array<int>"
    )
    return (
        _array_sum(F.transform(features, lambda feature: scaled_weights[feature]))
        / 1000
    )


def fit_weights(
    examples: DataFrame, num_features: int, num_iterations: int
) -> list[float]:
    """Fit a logistic regression of ``soft_label`` on ``features``, an array of indices below ``num_features``.

    Uses iterative scaling: each iteration runs one aggregation, then updates each weight by its share of the
    difference between the labels and the predictions of the examples that have its feature.
    """
    weights = [0.0] * num_features
    for _ in range(num_iterations):
        scored = examples.withColumn(
            "predicted", sigmoid(feature_log_odds(F.col("features"), weights))
        )
        feature_stats = (
            scored.withColumn("feature", F.explode("features"))
            .groupBy("feature")
            .agg(
                F.count("*"),
                F.sum("soft_label"),
                F.sum("predicted"),
                F.max(F.size("features")),
            )
        )
        for (
            feature,
            count,
            label_sum,
            predicted_sum,
            max_active_features,
        ) in feature_stats.collect():
            observed = (label_sum + _PRIOR_EXAMPLES / 2) / (count + _PRIOR_EXAMPLES)
            expected = (
                predicted_sum + _PRIOR_EXAMPLES * _scalar_sigmoid(weights[feature])
            ) / (count + _PRIOR_EXAMPLES)
            weights[feature] += (
                log_odds(observed) - log_odds(expected)
            ) / max_active_features
    return weights


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
