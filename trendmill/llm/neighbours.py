"""Approximate maximum inner product search (MIPS) over a sharded LSH forest.

Vectors are hash-partitioned by id into bounded shards, so duplicate vectors do not cause skew. Each
shard holds its part of every tree. Queries are sent to every shard in bounded blocks, and the
per-shard top-k candidates are merged.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.llm.prefix_forest import (
    HASH_BITS,
    LSHForest,
    LSHHasher,
    common_prefix_length,
)
from trendmill.sources.scratch import materialize

log = logging.getLogger(__name__)

SHARD_BYTES = 64 << 20
_QUERY_BATCH_SIZE = 1024
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    trees: int = 128,
    probes: int = 200,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the approximate top ``k`` ``vectors`` by inner product for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the original
    vectors. Ties are broken by ascending id, and a query's own id is excluded. A query returns
    fewer than ``k`` rows only if there are not enough candidates.

    Every vector is indexed. The search budget is calibrated by first running a brute-force search
    for up to ``probes`` sampled queries, then retrieving enough index entries to reach the target
    ``recall`` on their true neighbours.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors
    are zero-padded. If either input is empty, the result is empty.
    """
    if min(k, trees, probes) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, trees and probes must be positive, and recall must lie in (0, 1]"
        )
    spark = vectors.sparkSession
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
    n_vectors, dimensions, max_norm = vectors.agg(
        F.count("*"), _max_dimension(), F.max(norm)
    ).first()
    n_queries, query_dimensions = queries.agg(F.count("*"), _max_dimension()).first()
    if not n_vectors or not n_queries:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    hasher = LSHHasher(max(dimensions, query_dimensions), max_norm, trees)
    rows_per_task = max(1, shard_bytes // (8 * hasher.dimensions + 12 * trees))
    n_shards = max(
        math.ceil(n_vectors / rows_per_task), spark.sparkContext.defaultParallelism
    )
    n_blocks = math.ceil(n_queries / rows_per_task)
    sharded = vectors.withColumn("shard", _hash_bucket(n_shards))

    query_sample = queries.orderBy(F.xxhash64("vec_id")).limit(probes).toArrow()
    ground_truth = sharded.groupBy("shard").applyInArrow(
        lambda shard: _brute_force_search(hasher, k, shard, query_sample),
        "query_id long, vec_id long, score double, needed long",
    )
    required_entries = (
        _select_top_k(ground_truth, k).agg(F.percentile("needed", recall)).first()[0]
        or 0
    )
    # The lower bound ensures k rows besides the query itself, even if all trees return the same rows.
    search_budget = max(math.ceil(required_entries), trees * (k + 1))
    log.info(
        "gathering %d entries per query in each of %d shards", search_budget, n_shards
    )

    grouped_vectors = sharded.withColumn("block", _explode_buckets(n_blocks)).groupBy(
        "shard", "block"
    )
    replicated_queries = queries.withColumn(
        "shard", _explode_buckets(n_shards)
    ).withColumn("block", _hash_bucket(n_blocks))
    candidates = grouped_vectors.cogroup(
        replicated_queries.groupBy("shard", "block")
    ).applyInArrow(
        lambda shard, block: _search(hasher, k, search_budget, shard, block),
        "query_id long, vec_id long, score double",
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min("embedding").alias("embedding")), "vectors")


def _max_dimension() -> Column:
    return F.max(F.size("embedding"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(rows: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding zero-padded embedding matrix."""
    rows = rows.sort_by("vec_id")
    embeddings = rows["embedding"].combine_chunks()
    matrix = np.zeros((len(rows), dimensions))
    value_mask = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = embeddings.flatten().to_numpy()
    return rows["vec_id"].to_numpy(), matrix


class _ShardIndex:
    """LSH forest index over the vectors in one shard."""

    def __init__(self, rows: pa.Table, hasher: LSHHasher):
        self.ids, self.vectors = _to_matrix(rows, hasher.dimensions)
        self.strings = hasher.of_vectors(self.vectors)
        self.forest = LSHForest(self.strings)
        self._coarse = (self.vectors / hasher.max_norm).astype(np.float32)
        self._error = 4 * (hasher.dimensions + 2) * np.finfo(np.float32).eps

    def best(self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int) -> dict:
        """Return the top ``k`` candidate ``rows`` by inner product.

        Candidates are prefiltered in single precision with a tolerance for rounding error. Final
        scores are summed left to right so that identical vectors tie exactly wherever they are stored.
        """
        rows = rows[self.ids[rows] != query_id]
        if len(rows) > k:
            unit_query = (query / math.hypot(*query.tolist())).astype(np.float32)
            approx_scores = self._coarse.take(rows, axis=0) @ unit_query
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - self._error
            ]
        scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        query_ids = np.full(len(top_k), query_id)
        return {
            "query_id": query_ids,
            "vec_id": self.ids[rows[top_k]],
            "score": scores[top_k],
        }


def _concat_results(results: list[dict]) -> pa.Table:
    return pa.table(
        {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
    )


def _search(
    hasher: LSHHasher, k: int, search_budget: int, rows: pa.Table, query_block: pa.Table
) -> pa.Table:
    empty_ids = np.zeros(0, np.int64)
    results = [{"query_id": empty_ids, "vec_id": empty_ids, "score": np.zeros(0)}]
    if len(rows) and len(query_block):
        index = _ShardIndex(rows, hasher)
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            ids, queries = _to_matrix(
                query_block.slice(start, _QUERY_BATCH_SIZE), hasher.dimensions
            )
            ranges = index.forest.ascend(hasher.of_queries(queries), search_budget)
            for query_id, query, starts, sizes in zip(ids, queries, *ranges):
                results.append(
                    index.best(query_id, query, index.forest.rows_in(starts, sizes), k)
                )
    return _concat_results(results)


def _brute_force_search(
    hasher: LSHHasher, k: int, rows: pa.Table, probes: pa.Table
) -> pa.Table:
    """Return the shard's exact neighbours and the number of entries ``needed`` to retrieve each."""
    index, results = _ShardIndex(rows, hasher), []
    ids, queries = _to_matrix(probes, hasher.dimensions)
    for query_id, query, query_hashes in zip(ids, queries, hasher.of_queries(queries)):
        top_k = index.best(query_id, query, np.arange(len(rows)), k)
        neighbour_hashes = index.strings[np.searchsorted(index.ids, top_k["vec_id"])]
        depths = common_prefix_length(neighbour_hashes, query_hashes).max(axis=1)
        _, subtree_sizes = index.forest.under(
            query_hashes, np.minimum(depths + 1, HASH_BITS)[:, None]
        )
        results.append(
            top_k | {"needed": subtree_sizes.sum(axis=1) * (depths < HASH_BITS) + 1}
        )
    return _concat_results(results)
