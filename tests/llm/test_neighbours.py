import math

import numpy as np
import pytest

from tests.llm import made_up
from trendmill.llm import queries
from trendmill.llm.neighbours import find_nearest_neighbours
from trendmill.llm.prefix_forest import (
    HASH_BITS,
    LSHForest,
    LSHHasher,
    common_prefix_length,
)

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    result_df, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Assert that scores, ranks and ordering are exact, and return the mean recall@k."""
    rows_by_query = {query_id: [] for query_id in query_ids}
    hits = 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id, rows in rows_by_query.items():
        scores = dict(
            zip(ids.tolist(), np.cumsum(matrix * vectors[query_id], axis=1)[:, -1])
        )
        del scores[query_id]
        ranked = [(-row.score, row.vec_id) for row in rows]
        assert ranked == sorted((-scores[row.vec_id], row.vec_id) for row in rows)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        hits += len(
            set(ranked) & set(sorted((-s, vec_id) for vec_id, s in scores.items())[:k])
        )
    return hits / k / len(query_ids)


def test_job_meets_recall_target(spark, sample_data):
    corpus_dir = str(sample_data / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in made_up.table(corpus_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, corpus_dir), vectors, query_ids, 20
        )
        >= 0.95
    )


def test_recall_with_varying_norms_and_duplicates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    options = {"k": 5, "trees": 16, "probes": 100, "shard_bytes": 100_000}
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), **options
    )
    assert (
        validate_and_compute_recall(result_df, vectors, list(range(0, 3000, 10)), k=5)
        >= 0.9
    )


@pytest.mark.parametrize("wanted", [1, 200, 10**6])
def test_ascend_stops_at_longest_prefix_with_enough_candidates(wanted):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(
        0, 0.1, (2000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = LSHHasher(dimensions=16, max_norm=1.0, trees=8)
    vector_hashes = hasher.of_vectors(vectors)
    query_hashes = hasher.of_queries(vectors[::97] + 0.01)
    forest = LSHForest(vector_hashes)
    for query, *ranges in zip(query_hashes, *forest.ascend(query_hashes, wanted)):
        prefix_lengths = common_prefix_length(vector_hashes, query)
        depth = max(
            (d for d in range(HASH_BITS + 1) if (prefix_lengths >= d).sum() >= wanted),
            default=0,
        )
        candidates = forest.rows_in(*ranges)
        assert (
            candidates.tolist()
            == np.flatnonzero(prefix_lengths.max(axis=1) >= depth).tolist()
        )
        assert len(candidates) <= max(100, wanted)


def test_handles_edge_case_vectors_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (5, [-1.0]),
    ]
    rows += [(6, [0.5, 0.0, 9.0]), (6, [7.0, 7.0]), (None, [9.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 20)), SCHEMA
    )
    vectors_df = made_up.with_extra_columns(
        vectors_df, "score rank shard block query_id"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 20")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 6, 0.5),
        (0, 4, 5, -1.0),
    ]


def test_empty_tables_and_single_vector_have_no_neighbours(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(0, [1.0])])
    )
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []
