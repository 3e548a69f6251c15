"""Toxic span detection with a linear-chain CRF, and document scoring from its marginals."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.llm.arrays import (
    range_coverage_mask,
    group_sums,
    lists,
    offsets_to_group_ids,
    find_runs,
)
from trendmill.llm.crf import Tagger, HashedWords
from trendmill.llm.toxic_words import label_words
from trendmill.llm.training import Sample, sample_by_label, fit_on_executor, sigmoid

THRESHOLD = 0.7
_BATCH_BYTES = 1 << 17
_L2_PENALTY = 0.1
_RESULT_SCHEMA = (
    "score double, toxic_words double, spans array<struct<start: int, end: int>>"
)


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic ``calibration`` that maps its marginals to a probability."""

    tagger: Tagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        spans: str | None = None,
        max_rows: int = 4000,
        max_bytes: int = 8 << 20,
    ) -> "ToxicityModel":
        """Train on a sample of the labelled ``docs``, limited to ``max_rows`` and ``max_bytes``.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). ``spans`` optionally names a column of
        span annotations: lists of ``start`` and ``end`` code point offsets. Words in unannotated
        documents are labelled by ``label_words``. Rows with a null id, label or text are dropped.
        If the sample has no toxic words, the model scores every text 0.
        """
        sample = sample_by_label(docs, labels, "toxic", max_rows, max_bytes, note=spans)
        fitted = fit_on_executor(sample, partial(_fit, annotated=bool(spans)))
        weights, calibration = fitted or (
            Tagger.fit([]).weights,
            np.array([-np.inf, 0, 0]),
        )
        return cls(Tagger(weights), calibration)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

        Also adds ``toxic_words``, the expected toxic word count, and ``spans``, the code point
        ranges of words with a toxicity probability above 0.5.

        Texts are never truncated and rows are scored independently, so duplicates get identical
        results. Texts that are null, empty or contain no words score 0. Empty input returns an
        empty DataFrame.
        """
        scored = frames.with_kernel_columns(docs, self._score, _RESULT_SCHEMA)
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below ``threshold``, unchanged."""
        return frames.filter_documents(docs, self.score, F.col("score") < threshold)

    def _score(self, texts: pa.Array) -> dict:
        words = HashedWords(texts)
        marginals = self.tagger.marginals(words)
        scores = sigmoid(_calibration_features(marginals, words) @ self.calibration)
        spans = find_runs(marginals > 0.5, words.bounds)
        # Round off floating-point noise, which depends on a text's position in its batch.
        return {
            "score": np.round(scores * (np.diff(words.bounds) > 0), 10),
            "toxic_words": np.round(group_sums(marginals, words.bounds), 6),
            "spans": lists(
                spans.bounds, words.texts.character_spans(words.ranges, spans)
            ),
        }


def _fit(sample: Sample, annotated: bool) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit the tagger weights and calibration coefficients. Return None if no word is toxic."""
    is_toxic = sample.labels > 0
    batch_slices = list(frames.iter_batch_slices(sample.texts, _BATCH_BYTES))
    batches = [HashedWords(sample.texts[batch_slice]) for batch_slice in batch_slices]
    tags = label_words(batches, is_toxic)
    if annotated:
        for words, batch_tags, batch_slice in zip(batches, tags, batch_slices):
            _apply_span_annotations(batch_tags, words, sample.notes[batch_slice])
    if not any(map(np.any, tags)):
        return None
    tagger = Tagger.fit(list(zip(batches, tags)))
    features = np.vstack(
        [_calibration_features(tagger.marginals(words), words) for words in batches]
    )
    return tagger.weights, _calibrate(
        features, is_toxic, sample.weights / sample.weights.mean()
    )


def _apply_span_annotations(
    tags: np.ndarray, words: HashedWords, annotations: list[list | None]
) -> None:
    """Overwrite ``tags`` in place for annotated texts, tagging only words that overlap a span."""
    text_ids = offsets_to_group_ids(words.bounds)
    word_starts, word_ends = (
        words.texts.characters_before(offsets, text_ids) for offsets in words.ranges[:2]
    )
    for spans, start, stop in zip(annotations, words.bounds, words.bounds[1:]):
        if spans is not None:
            span_bounds = [
                (span["start"] or 0, span["end"] or 0) for span in spans if span
            ]
            span_starts, span_ends = np.array(span_bounds, np.int64).reshape(-1, 2).T
            start_indices = np.searchsorted(word_ends[start:stop], span_starts, "right")
            stop_indices = np.maximum(
                np.searchsorted(word_starts[start:stop], span_ends), start_indices
            )
            tags[start:stop] = range_coverage_mask(
                stop - start, start_indices, stop_indices
            )


def _calibration_features(marginals: np.ndarray, words: HashedWords) -> np.ndarray:
    """Build per-text features: an intercept, log toxic word count and log total word count.

    Marginals are squared so that many low-probability words do not add up to a high score.
    """
    toxic_counts = group_sums(marginals**2, words.bounds)
    word_counts = np.diff(words.bounds)
    columns = [
        np.ones_like(toxic_counts),
        np.log(toxic_counts + 0.01),
        np.log1p(word_counts),
    ]
    return np.column_stack(columns)


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the calibration, constrained so that text length can lower a score but never raise it."""
    coefficients = _logistic_regression(features, is_toxic, weights)
    if coefficients[-1] <= 0:
        return coefficients
    return np.append(_logistic_regression(features[:, :-1], is_toxic, weights), 0)


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method, with a small L2 penalty."""
    coefficients = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge @ coefficients
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients
