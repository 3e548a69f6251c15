"""A linear-chain conditional random field that tags words as inside or outside a span.

With two tags, all but one of the transition weights can be absorbed into the unary weights. The
remaining one is the *coupling*: the pairwise score for adjacent words that are both inside a span.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendmill.llm.arrays import Texts, splitmix64
from trendmill.llm.training import adagrad

FEATURE_BITS = 20
FEATURE_BUCKETS = 1 << FEATURE_BITS
PREFIX_BYTES = (4, 6, 7)
_BIAS = FEATURE_BUCKETS
_COUPLING = FEATURE_BUCKETS + 1
_MAX_LOG_ODDS = 30
_STEPS, _RATE = 120, 1.0


class HashedWords:
    """Hashes of the lowercased words in a batch of texts, and of their prefixes (``stems``)."""

    def __init__(self, strings: pa.Array):
        self.texts = Texts.of(strings)
        letters = self.texts.letters()
        self.ranges = starts, ends, self.bounds = letters.words()
        self.hashes = letters.hashes(starts, ends)
        self.stems = [
            letters.hashes(starts, np.minimum(starts + n, ends)) for n in PREFIX_BYTES
        ]
        # True if a word is in the same text as the previous word, with a trailing False sentinel.
        self.follows = np.ones(len(starts) + 1, bool)
        self.follows[self.bounds] = False

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next word hashes for each word, or 0 at a text boundary."""
        prev_hashes = np.roll(self.hashes, 1)
        next_hashes = np.roll(self.hashes, -1)
        return prev_hashes * self.follows[:-1], next_hashes * self.follows[1:]

    def features(self) -> np.ndarray:
        """Return hash bucket indices, with one row per feature type and one column per word."""
        feature_hashes = [self.hashes, *self.stems, *self.neighbours()]
        multipliers = splitmix64(np.arange(len(feature_hashes)))[:, None] | np.uint64(1)
        return (
            np.array(feature_hashes) * multipliers >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)


class Tagger(NamedTuple):
    """A CRF tagger. ``weights`` holds the hashed feature weights, then the bias and coupling."""

    weights: np.ndarray

    @classmethod
    def fit(cls, batches: Sequence[tuple[HashedWords, np.ndarray]]) -> "Tagger":
        """Fit the weights by maximum likelihood. Tags are True for words inside a span."""
        num_inside = sum(t.sum() for _, t in batches)
        num_words = sum(len(t) for _, t in batches)
        weights = np.zeros(FEATURE_BUCKETS + 2)
        weights[_BIAS] = (
            math.log(num_inside / (num_words - num_inside + 1))
            if num_inside
            else -_MAX_LOG_ODDS
        )
        examples = [
            _Examples.of(words, tags)
            for words, tags in batches
            if num_inside and len(tags)
        ]
        return cls(
            adagrad(weights, examples, _gradient, _STEPS, _RATE).astype(np.float32)
        )

    def marginals(self, words: HashedWords) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        unary_scores = (
            self.weights[words.features()].sum(axis=0, dtype=float)
            + self.weights[_BIAS]
        )
        return forward_backward(
            unary_scores, float(self.weights[_COUPLING]) * words.follows
        )[0]


def forward_backward(
    unary_scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(word is inside) and P(word and previous word are both inside).

    ``unary_scores`` holds each word's log-potential for the inside tag. ``couplings`` has one value
    before each word and one after the last; a 0 splits the chain into independent sequences.
    """
    odds = np.exp(np.clip(unary_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(couplings)
    forward = _propagate_messages(odds, transitions[:-1])
    backward = _propagate_messages(odds[::-1], transitions[:0:-1])[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = np.roll(forward, 1) * transitions[:-1]
    return marginals, marginals * prev_odds / (1 + prev_odds)


def _propagate_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the messages in one direction, expressed as odds.

    The recurrence is r[i] = odds[i] (1 + transitions[i] r[i-1]) / (1 + r[i-1]).

    The chain is split into chunks, and each step is vectorised across them. A first pass multiplies
    each chunk's transfer matrices to get the exact initial message for the next chunk.
    """
    size = len(odds)
    chunk_size = math.isqrt(size // 16) + 1
    odds, transitions = (
        np.pad(values, (0, -size % chunk_size), constant_values=1)
        .reshape(-1, chunk_size)
        .T.copy()
        for values in (odds, transitions)
    )
    outside, inside = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
    for step_odds, step_transitions in zip(odds, transitions):
        outside, inside = outside + inside, step_odds * (
            outside + step_transitions * inside
        )
        outside, inside = outside / outside[0], inside / outside[0]
    initial_messages = [0.0]
    for a, b, c, d in zip(*inside.tolist(), *outside.tolist()):
        initial_messages.append(
            (a + b * initial_messages[-1]) / (c + d * initial_messages[-1])
        )

    message = np.array(initial_messages[:-1])
    for step_odds, step_transitions in zip(odds, transitions):
        step_odds *= (1 + step_transitions * message) / (1 + message)
        message = step_odds
    return odds.T.ravel()[:size]


class _Examples(NamedTuple):
    """A training batch of tagged words. ``features`` indexes into its distinct ``buckets``."""

    buckets: np.ndarray
    features: np.ndarray
    follows: np.ndarray
    tags: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, tags: np.ndarray) -> "_Examples":
        buckets, features = np.unique(words.features(), return_inverse=True)
        return cls(
            buckets,
            features.reshape(-1, len(tags)).astype(np.int32),
            words.follows,
            tags,
        )


def _gradient(
    weights: np.ndarray, examples: _Examples
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient (expected minus observed feature counts) as indices and values."""
    buckets, features, has_prev, tags = examples
    unary_scores = weights[buckets][features].sum(axis=0) + weights[_BIAS]
    marginals, pair_marginals = forward_backward(
        unary_scores, weights[_COUPLING] * has_prev
    )
    residuals = marginals - tags
    pair_residuals = (pair_marginals - (tags & np.roll(tags, 1)))[has_prev[:-1]]
    feature_gradients = sum(
        np.bincount(row, residuals, len(buckets)) for row in features
    )
    weight_indices = np.append(buckets, [_BIAS, _COUPLING])
    return weight_indices, np.append(
        feature_gradients, [residuals.sum(), pair_residuals.sum()]
    )
