"""LSH Forest (Bawa, Condie and Ganesan, WWW 2005) for maximum inner product search.

Each tree hashes every vector to a random-hyperplane bit signature and is stored as a sorted array
of signatures, so those sharing a prefix form a contiguous range. A query first finds its longest
prefix match in each tree, then shortens the prefix across all trees until it has enough
candidates. The search therefore stays narrow in dense regions and widens in sparse ones.
"""

from typing import NamedTuple

import numpy as np

from trendmill.llm.arrays import ranges

HASH_BITS = 48
_ROW_BATCH_SIZE = 1024


class LSHHasher(NamedTuple):
    """Per-tree hash functions, derived deterministically from ``seed`` in every task.

    Indexed vectors are augmented with one dimension so that they all have norm ``max_norm``. This
    reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    max_norm: float
    trees: int
    seed: int = 0

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._strings(np.column_stack([scaled, extra_dim]))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._strings(np.column_stack([scaled, np.zeros(len(queries))]))

    def _strings(self, points: np.ndarray) -> np.ndarray:
        """Return one signature per point and tree, with the tree index in the high bits."""
        shape = (self.dimensions + 1, self.trees * HASH_BITS)
        planes = np.random.default_rng(self.seed).standard_normal(shape, np.float32)
        packed = np.zeros((len(points), self.trees, 8), np.uint8)
        for start in range(0, len(points), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            bits = np.packbits(points[rows].astype(np.float32) @ planes > 0, axis=1)
            packed[rows, :, : HASH_BITS // 8] = bits.reshape(len(bits), self.trees, -1)
        return packed.view("<i8")[:, :, 0] | np.arange(self.trees) << HASH_BITS


class LSHForest:
    """Index of concatenated, sorted per-tree signature arrays. Each query is a signature row."""

    def __init__(self, signatures: np.ndarray):
        order = np.argsort(signatures.T, axis=1)
        self._size = len(signatures)
        self._strings = np.take_along_axis(signatures.T, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the length of each query signature's longest prefix match in its tree."""
        positions = np.searchsorted(self._strings, queries)
        adjacent = (
            self._strings.take(positions - offset, mode="clip") for offset in (0, 1)
        )
        return np.maximum(
            *(common_prefix_length(queries, signatures) for signatures in adjacent)
        )

    def ascend(
        self, queries: np.ndarray, min_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the candidate range for each query and tree.

        Each query uses the longest prefix that matches at least ``min_entries`` across all trees.
        """
        # Sort the lookups for better CPU cache locality.
        order = np.argsort(queries, axis=None)
        signatures = queries.ravel()[order]
        query_idx = order // queries.shape[1]
        max_depths = self.descend(signatures)
        starts, sizes = np.zeros((2, *queries.shape), np.int64)
        for depth in range(max_depths.max(), -1, -1):
            active = np.flatnonzero(
                (max_depths >= depth) & (sizes.sum(axis=1) < min_entries)[query_idx]
            )
            flat_idx = order[active]
            starts.flat[flat_idx], sizes.flat[flat_idx] = self.under(
                signatures[active], depth
            )
        return starts, sizes

    def under(
        self, signatures: np.ndarray, depth: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the range matching each signature's first ``depth`` bits."""
        suffix_bits = HASH_BITS - depth
        lower_bounds = signatures >> suffix_bits << suffix_bits
        starts = np.searchsorted(self._strings, lower_bounds)
        return (
            starts,
            np.searchsorted(self._strings, lower_bounds + (1 << suffix_bits)) - starts,
        )

    def rows_in(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in one query's ranges, in ascending order."""
        is_candidate = np.zeros(self._size, bool)
        is_candidate[self._rows[ranges(starts, sizes)]] = True
        return np.flatnonzero(is_candidate)


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the signatures' common prefix length in bits; negative if their trees differ."""
    return HASH_BITS - np.frexp(left ^ right)[1].astype(np.int64)
