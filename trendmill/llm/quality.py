"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent score. The
probability of a given grade or higher is the sigmoid of that score minus the grade's threshold.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.llm.arrays import (
    Texts,
    make_byte_table,
    splitmix64,
    offsets_to_group_ids,
)
from trendmill.llm.training import (
    Sample,
    adagrad,
    sample_by_label,
    fit_on_executor,
    sigmoid,
)

FEATURE_BITS = 20
_FEATURE_BUCKETS = 1 << FEATURE_BITS
_BATCH_BYTES = 1 << 17
_STEPS, _RATE = 1000, 2.0
_TOKEN_KINDS = make_byte_table(
    lambda byte: (
        0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    )
)
_BYTE_SHAPES = make_byte_table(
    lambda byte: (
        0
        if byte.islower() or not byte.isascii()
        else 1 + byte.isalnum() + byte.isdigit()
    )
)


class _Features(NamedTuple):
    """Sparse feature matrix in COO format, with one row per text."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    size: int

    @classmethod
    def of(cls, strings: pa.Array) -> "_Features":
        """Extract log-scaled relative frequencies of tokens and token-shape bigrams.

        Tokens are words and runs of punctuation. A shape encodes the class of a token's first and
        last characters (lowercase, uppercase, digit or symbol) and whether it repeats the previous
        token.
        """
        texts = Texts.of(strings)
        starts, ends, bounds = texts.words(_TOKEN_KINDS)
        tokens = texts.lower_ascii().hashes(starts, ends)
        text_idx = offsets_to_group_ids(bounds)
        has_prev = np.diff(text_idx, prepend=-1) == 0
        byte_shapes = texts.codes(_BYTE_SHAPES)
        is_repeat = has_prev & (tokens == np.roll(tokens, 1))
        shapes = 1 + byte_shapes[starts] + 4 * byte_shapes[ends - 1] + 16 * is_repeat
        shape_bigrams = splitmix64(shapes + 64 * has_prev * np.roll(shapes, 1))

        buckets = np.array([tokens, shape_bigrams]).view(np.int64) & (
            _FEATURE_BUCKETS - 1
        )
        flat_idx, counts = np.unique(
            buckets | text_idx << FEATURE_BITS, return_counts=True
        )
        rows = flat_idx >> FEATURE_BITS
        values = np.log1p(100 * counts / np.diff(bounds)[rows]) / np.log1p(100)
        return cls(rows, flat_idx & (_FEATURE_BUCKETS - 1), values, len(strings))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.buckets] * self.values, self.size)


class QualityModel(NamedTuple):
    """Ordinal model with ascending ``grades`` and ascending thresholds for all but the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rows: int = 6000,
        max_bytes: int = 12 << 20,
    ) -> "QualityModel":
        """Fit on a sample of the rated ``docs``, limited by ``max_rows`` and ``max_bytes``.

        ``ratings`` has ``doc_id`` and a numeric ``grade`` with few levels, where higher is better.
        Rows with a null id, grade or text are dropped. A document with two grades is a training
        example for both. If only one grade occurs, the model always predicts it; with no training
        data, it predicts grade 0.
        """
        fitted = fit_on_executor(
            sample_by_label(docs, ratings, "grade", max_rows, max_bytes), _fit
        )
        return cls(*(fitted or _constant_grade_model(0.0)))

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true when it is at least
        ``min_probability``. Texts are never truncated and rows are scored independently, so
        duplicates get identical results. Null, empty and blank texts get the lowest grade with
        probability 1. Empty input returns an empty DataFrame.
        """

        def predict_batch(strings: pa.Array) -> dict:
            features = _Features.of(strings)
            has_tokens = np.bincount(features.rows, minlength=features.size) > 0
            scores = np.where(has_tokens, features.times(self.weights), -np.inf)
            tail_probs = _tail_probabilities(scores, self.thresholds)
            return {
                "expected_grade": (-np.diff(tail_probs) * self.grades).sum(axis=1),
                "tail_probability": tail_probs[
                    :, np.searchsorted(self.grades, min_grade)
                ],
            }

        graded = frames.with_kernel_columns(
            docs, predict_batch, "expected_grade double, tail_probability double"
        )
        return graded.withColumn("keep", F.col("tail_probability") >= min_probability)


def _fit(sample: Sample) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grades, levels = np.unique(sample.labels.astype(float), return_inverse=True)
    if len(grades) == 1:
        return _constant_grade_model(grades[0])
    sample_weights = sample.weights / sample.weights.mean()
    batches = [
        _Examples.of(sample.texts[rows], levels[rows], sample_weights[rows])
        for rows in frames.iter_batch_slices(sample.texts, _BATCH_BYTES)
    ]
    fitted = adagrad(
        np.zeros(_FEATURE_BUCKETS + len(grades) - 1), batches, _gradient, _STEPS, _RATE
    )
    return (
        grades,
        _decode_thresholds(fitted),
        fitted[:_FEATURE_BUCKETS].astype(np.float32),
    )


def _constant_grade_model(grade: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.array([grade]), np.zeros(0), np.zeros(_FEATURE_BUCKETS, np.float32)


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Decode the thresholds, stored after the weights as a first value and log increments."""
    return np.cumsum(
        np.append(
            parameters[_FEATURE_BUCKETS], np.exp(parameters[_FEATURE_BUCKETS + 1 :])
        )
    )


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= g) for each text and grade g, with a trailing column of zeros."""
    probs = sigmoid(scores[:, None] - thresholds)
    return np.column_stack([np.ones_like(scores), probs, np.zeros_like(scores)])


class _Examples(NamedTuple):
    """Training batch whose ``features`` index into ``buckets``, the hash buckets it uses."""

    buckets: np.ndarray
    features: _Features
    levels: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls, strings: pa.Array, levels: np.ndarray, sample_weights: np.ndarray
    ) -> "_Examples":
        features = _Features.of(strings)
        buckets, bucket_idx = np.unique(features.buckets, return_inverse=True)
        return cls(
            buckets, features._replace(buckets=bucket_idx), levels, sample_weights
        )


def _gradient(
    parameters: np.ndarray, examples: _Examples
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient of the negative log-likelihood as (indices, values)."""
    buckets, features, levels, sample_weights = examples
    tail_probs = _tail_probabilities(
        features.times(parameters[buckets]), _decode_thresholds(parameters)
    )
    p_ge, p_gt = (
        tail_probs[np.arange(features.size), levels + offset] for offset in (0, 1)
    )
    scale = sample_weights / np.maximum(p_ge - p_gt, 1e-12)
    d_lower = scale * p_ge * (1 - p_ge)
    d_upper = -scale * p_gt * (1 - p_gt)

    d_score = -(d_lower + d_upper)
    d_weight = np.bincount(features.buckets, features.values * d_score[features.rows])
    width = tail_probs.shape[1]
    d_threshold = np.bincount(levels, d_lower, width) + np.bincount(
        levels + 1, d_upper, width
    )
    d_increment = np.cumsum(d_threshold[-2:0:-1])[::-1]
    d_increment[1:] *= np.exp(parameters[_FEATURE_BUCKETS + 1 :])
    return np.append(buckets, np.arange(_FEATURE_BUCKETS, len(parameters))), np.append(
        d_weight, d_increment
    )
