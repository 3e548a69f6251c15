"""b-bit MinHash (Li and König, WWW 2010): packed signatures, band keys and Jaccard estimation."""

import math
import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.arrays import Texts, counts_to_offsets, splitmix64, ranges
from trendmill.llm.frames import with_kernel_columns

# Maximum LSH false negative rate for a pair exactly at the threshold. It falls as similarity rises.
BAND_MISS_RATE = 1e-5
# Prune a pair only if its estimate is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 5
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Shingling, similarity threshold and signature size settings for b-bit MinHash.

    Text is split on ASCII whitespace, with A-Z lower-cased. Its shingle set contains the distinct
    n-grams of ``shingle_words`` words. A shorter text forms a single shingle, and a text without
    words has none. Two sets are similar if their Jaccard index is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.minima < 64 or self.minima % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "signatures take a multiple of 64 minima, with 1 to 32 bits of each"
            )

    @property
    def band_width(self) -> int:
        """The largest number of MinHash values per band that satisfies ``BAND_MISS_RATE``."""
        widths = range(1, self.minima + 1)
        miss_rates = {w: (1 - self.threshold**w) ** (self.minima // w) for w in widths}
        return max((w for w in widths if miss_rates[w] <= BAND_MISS_RATE), default=1)

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, the packed ``signature`` and ``bands`` (one LSH key per band)."""
        schema = "n_shingles long, signature array<long>, bands array<long>"
        return with_kernel_columns(docs, self._sketch, schema)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard index from two signatures, correcting for random b-bit collisions.

        Signatures store one bit plane per retained bit, so each popcount compares 64 values.
        """
        plane_size = self.minima // 64
        xors = [left[i].bitwiseXOR(right[i]) for i in range(self.bits * plane_size)]
        mismatches = (
            reduce(lambda a, b: a.bitwiseOR(b), xors[i::plane_size])
            for i in range(plane_size)
        )
        match_rate = (
            1 - reduce(operator.add, map(F.bit_count, mismatches)) / self.minima
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def may_be_similar(self, left: Column, right: Column) -> Column:
        """Check whether two signatures are similar enough to warrant an exact set comparison."""
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.minima) / (
            1 - collision_prob
        )
        return (
            self.estimate(left, right) >= self.threshold - ESTIMATE_MARGIN * std_error
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the shingle set of a text containing at least one word."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def is_similar(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        """Check the exact Jaccard index against the threshold using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * intersections >= numerator * unions

    def _shingle_hashes(self, strings: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(strings).lower_ascii()
        words = texts.words()
        word_hashes = texts.hashes(words.starts, words.ends)
        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = ranges(words.bounds[:-1], counts)
        text_lengths = np.repeat(n_words, counts)
        hashes = word_hashes[starts]
        for offset in range(1, self.shingle_words):
            hashes = splitmix64(hashes) + word_hashes.take(
                starts + offset, mode="clip"
            ) * (text_lengths > offset)
        return np.split(hashes, counts_to_offsets(counts)[1:-1])

    def _sketch(self, strings: pa.Array) -> dict:
        permutations = splitmix64(np.arange(self.minima)).astype(np.uint32) | np.uint32(
            1
        )
        minima = np.full(
            (len(strings), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        shingle_counts = []
        for row_minima, hashes in zip(minima, self._shingle_hashes(strings)):
            hashes.sort()
            shingle_counts.append(
                len(hashes) - np.count_nonzero(hashes[1:] == hashes[:-1])
            )
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                batch = hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                    np.uint32
                )
                np.minimum(
                    row_minima, (batch * permutations).min(axis=0), out=row_minima
                )

        # A product's low bits depend on only a few bits of its factors, so rehash the minima first.
        minima = splitmix64(minima + (np.arange(self.minima) << 32))
        bit_planes = [
            np.packbits(minima & (1 << bit) > 0, axis=1) for bit in range(self.bits)
        ]
        width = self.band_width
        bands = (
            minima[:, : self.minima // width * width]
            .reshape(len(strings), -1, width)
            .sum(2)
        )
        return {
            "n_shingles": shingle_counts,
            "signature": list(np.hstack(bit_planes).view(np.int64)),
            "bands": list(bands.view(np.int64)),
        }
