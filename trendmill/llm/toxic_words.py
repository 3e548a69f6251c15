"""Weak word-level toxicity labels derived from document-level labels.

A word in a toxic document is labelled toxic if the word or its stem is significantly
overrepresented in toxic documents. All words in other documents are labelled non-toxic.
"""

from collections.abc import Sequence

import numpy as np

from trendmill.llm.arrays import counts_to_offsets, splitmix64, offsets_to_group_ids
from trendmill.llm.crf import HashedWords

# Margin by which a feature's log-likelihood ratio must exceed the multiple-testing correction.
EVIDENCE_MARGIN = 3.0
# Minimum ratio of a document's odds of being toxic, given the feature, to the baseline odds.
MIN_ODDS_RATIO = 6.0
MIN_TOXIC_DOCUMENTS = 3
_COPY_FINGERPRINTS = 6


def label_words(
    batches: Sequence[HashedWords], is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Return a toxic-word mask per batch. ``is_toxic`` has one label per text across all batches."""
    bounds = counts_to_offsets(
        np.concatenate([np.diff(words.bounds) for words in batches])
    )
    text_idx = offsets_to_group_ids(bounds)
    hashes = np.concatenate([words.hashes for words in batches])
    _, first_idx = np.unique(hashes + splitmix64(text_idx), return_index=True)
    first_idx = first_idx[_non_duplicate_mask(hashes, bounds)[text_idx[first_idx]]]

    is_selected = np.zeros(len(hashes), bool)
    for keys in map(
        np.concatenate, zip(*([words.hashes, *words.stems] for words in batches))
    ):
        is_selected |= np.isin(
            keys, _select_toxic_features(keys[first_idx], text_idx[first_idx], is_toxic)
        )
    batch_offsets = counts_to_offsets([len(words.hashes) for words in batches])
    return np.split(is_selected & is_toxic[text_idx], batch_offsets[1:-1])


def _non_duplicate_mask(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of texts that are not MinHash near-duplicates of an earlier text.

    Duplicates would inflate the counts and could make any word appear significant.
    """
    factors = splitmix64(np.arange(2 * _COPY_FINGERPRINTS)) | np.uint64(1)
    seen, keep_mask = set(), []
    for word_hashes in np.split(hashes, bounds[1:-1]):
        bigrams = splitmix64(np.roll(word_hashes, 1)) + word_hashes
        minhashes = (bigrams[:, None] * factors).min(
            axis=0, initial=np.iinfo(np.uint64).max
        )
        fingerprints = minhashes.reshape(-1, 2).sum(axis=1).tolist()
        keep_mask.append(seen.isdisjoint(fingerprints))
        seen.update(fingerprints)
    return np.array(keep_mask)


def _select_toxic_features(
    keys: np.ndarray, text_idx: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the ``keys`` that pass a likelihood-ratio test with a multiple-testing correction."""
    in_toxic = is_toxic[text_idx]
    if in_toxic.all() or not in_toxic.any():
        return keys[:0]
    unique_keys, key_idx, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    n_toxic = np.bincount(key_idx, in_toxic)
    n_non_toxic = counts - n_toxic
    base_rate = in_toxic.mean()
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (counts * expected_rate))
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_non_toxic, 1 - base_rate),
        )
    )
    n_comparisons = len(counts) - np.searchsorted(np.sort(counts), counts)
    toxic_key_idx = np.unique(
        key_idx[in_toxic] * len(is_toxic) + text_idx[in_toxic]
    ) // len(is_toxic)
    return unique_keys[
        (log_likelihood_ratio >= np.log(n_comparisons) + EVIDENCE_MARGIN)
        & (n_toxic * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * n_non_toxic)
        & (
            np.bincount(toxic_key_idx, minlength=len(unique_keys))
            >= MIN_TOXIC_DOCUMENTS
        )
    ]
