"""Toxicity scoring with logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The features of a text are its words, word stems, bigrams and skip-grams. They are binary and not
normalized by text length, so a few insults carry the same weight in a long text as in a short one.
The optimizer (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) uses per-feature
learning rates, and its L1 regularization leaves all but a few hundred weights at exactly zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import quoted_col
from stockframe.llm import ragged
from stockframe.llm.text import (
    LETTER,
    NUMBER,
    SLICE_BYTES,
    character_classes,
    lowercase_code_points,
    map_texts,
    runs,
    span_hashes,
    sanitize_text,
)
from stockframe.storage import stage

TOXICITY_THRESHOLD = 0.3

# Words and stems hash into the lower half of the feature space, word pairs into the upper half.
_HALF_BITS = 21
NUM_FEATURES = 2 << _HALF_BITS

# Word prefixes of these lengths are also features, so that inflected forms share weights.
_STEM_LENGTHS = (5, 6)
# Hash salt by word distance: 1 for bigrams, 2 and 3 for skip-grams.
_PAIR_SALTS = {1: 1, 2: 2, 3: 2}
# Down-weight pairs: they outnumber words three to one and are largely redundant with them.
_PAIR_VALUE = 0.3
_MIX_FIRST = np.uint64(0xD6E8FEB86659FD93)
_MIX_ALL = np.uint64(0xBF58476D1CE4E5B9)

_BIAS = -1
_PRIOR_RATE = 0.1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``prior_texts`` is the pseudo-count that smooths each feature towards the base rate."""

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 6
    prior_texts: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The bias and the non-zero weights by feature index, of which there are at most ``NUM_FEATURES``."""

    bias: float
    weights: dict[int, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    max_rows: int = 20_000,
    max_bytes: int = 96 << 20,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks 1 (toxic) or 0 (clean).

    Training is sequential, so it uses a random sample of untruncated texts, limited to ``max_rows``
    labelled rows and ``max_bytes`` in total. Other labels, nulls and ids without a document are
    ignored. Texts are deduplicated per label, and an id with both labels is treated as toxic.
    If there are no labelled texts, the model scores every text 0.1.
    """
    texts = docs.select(
        quoted_col(id_col).alias("id"),
        sanitize_text(quoted_col(text_col)).alias("text"),
    )
    sampled_labels = (
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).try_cast("int").alias("label"),
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id", F.lit(settings.seed)), "id")
        .limit(max_rows)
    )
    classes = character_classes()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = [], []
        for batch in batches:
            targets += batch["label"].to_pylist()
            for chunk in ragged.iter_slices(batch["text"], SLICE_BYTES):
                row_ids, features = _deduplicate_features(
                    *_extract_features(chunk, classes)
                )
                examples += np.split(
                    features.astype(np.int32),
                    np.searchsorted(row_ids, np.arange(1, len(chunk))),
                )
        bias, weights = _train_ftrl(examples, targets, settings)
        nonzero = np.flatnonzero(weights)
        yield pa.record_batch(
            {
                "feature": np.append(nonzero, _BIAS),
                "weight": [*weights[nonzero].tolist(), bias],
            }
        )

    labelled = (
        texts.join(F.broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
    sample = stage(
        labelled.withColumns(
            {"draw": F.xxhash64("text", "label"), "bytes": F.octet_length("text")}
        )
    )
    sizes = sample.rows.select("draw", "bytes").orderBy("draw").take(max_rows)
    within_budget = sizes[
        : np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
    ]
    coefficients = dict(
        sample.rows.where(
            F.col("draw") <= (within_budget[-1].draw if within_budget else None)
        )
        .repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(train_partition, "feature long, weight double")
        .collect()
    )
    sample.release()
    return ToxicityModel(
        bias=coefficients.pop(_BIAS, _log_odds(_PRIOR_RATE)), weights=coefficients
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full text. The weights are shipped in the task closure.

    A null or empty text is scored by the bias alone, and identical texts get identical scores. All rows
    are kept, including duplicates, and an existing ``toxicity`` column is overwritten.
    """
    bias, classes = model.bias, character_classes()
    model_features = np.array(sorted(model.weights), np.int64)
    weights = np.array(
        [model.weights[feature] for feature in model_features.tolist()], float
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        has_weight = np.zeros(NUM_FEATURES, bool)
        has_weight[model_features] = True
        row_ids, features = _extract_features(texts, classes)
        matches = np.flatnonzero(has_weight[features])
        row_ids, features = _deduplicate_features(row_ids[matches], features[matches])
        logits = bias + np.bincount(
            row_ids, weights[np.searchsorted(model_features, features)], len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(logits / 2))

    return docs.withColumn(
        "toxicity", map_texts(quoted_col(text_col), score_batch, "double")
    )


def _extract_features(
    texts: pa.Array, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of every feature in ``texts``, including duplicates."""
    code_points, offsets = lowercase_code_points(texts)
    char_classes = classes.take(code_points)
    starts, ends = runs((char_classes == LETTER) | (char_classes == NUMBER), offsets)
    word_rows = ragged.row_indices(np.searchsorted(starts, offsets))
    forms = span_hashes(
        code_points,
        starts,
        np.stack([ends, *(np.minimum(ends, starts + n) for n in _STEM_LENGTHS)]),
    )

    def to_feature_index(hashes: np.ndarray, salt: int) -> np.ndarray:
        return (
            ((hashes + np.uint64(salt)) * _MIX_ALL) >> np.uint64(64 - _HALF_BITS)
        ).view(np.int64)

    row_ids = [word_rows] * len(forms)
    features = [to_feature_index(form, salt) for salt, form in enumerate(forms)]
    word_hashes = forms[0]
    for distance, salt in _PAIR_SALTS.items():
        same_text = word_rows[distance:] == word_rows[:-distance]
        pair_hashes = word_hashes[:-distance] * _MIX_FIRST + word_hashes[distance:]
        row_ids.append(word_rows[distance:][same_text])
        features.append(
            to_feature_index(pair_hashes[same_text], salt) + (1 << _HALF_BITS)
        )
    return np.concatenate(row_ids), np.concatenate(features)


def _deduplicate_features(
    row_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(row_ids * NUM_FEATURES + features)
    return np.divmod(packed_keys[np.diff(packed_keys, prepend=-1) != 0], NUM_FEATURES)


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))


def _feature_values(
    examples: list[np.ndarray], targets: list[int], base_rate: float, prior_texts: float
) -> np.ndarray:
    """Return each feature's value when present: the absolute shift in log odds that it causes on its own.

    This scaling (Wang and Manning, "Baselines and Bigrams", 2012) lets the few informative features of a
    long text pass the L1 threshold before its many uninformative ones do.
    """
    doc_counts = np.empty((2, NUM_FEATURES), np.float32)
    doc_counts[0], doc_counts[1] = (
        prior_texts * (1 - base_rate),
        prior_texts * base_rate,
    )
    for features, target in zip(examples, targets):
        doc_counts[target, features] += 1
    values = np.abs(
        np.log(doc_counts[1] / doc_counts[0]) - np.float32(_log_odds(base_rate))
    )
    values[1 << _HALF_BITS :] *= _PAIR_VALUE
    return values


def _train_ftrl(
    examples: list[np.ndarray], targets: list[int], settings: FtrlConfig
) -> tuple[float, np.ndarray]:
    """Return the bias and each feature's weight times its value. ``z`` and ``n`` are the FTRL paper's accumulators."""
    base_rate = (sum(targets) + _PRIOR_RATE) / (len(targets) + 1)
    values = _feature_values(examples, targets, base_rate, settings.prior_texts)
    z, n = np.zeros((2, NUM_FEATURES), np.float32)
    bias, bias_n = _log_odds(base_rate), 0.0

    def compute_weights(z_values: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z_values - np.clip(z_values, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            features = examples[index].astype(np.intp)
            x = values[features]
            old_z = z[features]
            old_n = n[features]
            sqrt_n = np.sqrt(old_n)
            weights = compute_weights(old_z, sqrt_n)
            error = (
                0.5 + 0.5 * math.tanh((bias + float(weights @ x)) / 2) - targets[index]
            )
            gradient = error * x
            n[features] = new_n = old_n + gradient**2
            z[features] = (
                old_z + gradient - (np.sqrt(new_n) - sqrt_n) / settings.alpha * weights
            )
            bias_n += error**2
            bias -= settings.alpha * error / (settings.beta + math.sqrt(bias_n))
    return bias, compute_weights(z, np.sqrt(n)) * values
