"""Near-duplicate clustering using b-bit MinHash LSH with exact Jaccard verification.

Exact duplicates are first collapsed into one *node*. Nodes with the same band key share a *bucket*,
and only those nodes are compared: first by signature, then by shingle set if the signatures are
close. Only connected components are needed, so a bucket's pairs are never fully enumerated:

1. Compare each node with its bucket's representative, which merges most of any large group.
2. In buckets that still span multiple groups, compare each group's nodes with those of the larger
   groups so that no edge is missed. Nodes in the same group are not compared again.

In both passes, a *probe* node (``is_guest``) is compared with a *block* of candidate nodes (keyed
by ``pack`` and ``part``) in one task. Salting (``lane``) bounds task size, even for skewed buckets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.llm.arrays import counts_to_offsets, group_sums
from trendmill.llm.minhash import MinHash
from trendmill.operators.components import connected_components
from trendmill.operators.joins import broadcast_if_small, null_safe_join
from trendmill.sources.scratch import materialize

# Target number of shingles per block. Each node counts as at least 1/NODES_PER_LANE of this.
PACK_SHINGLES = 1 << 17
NODES_PER_LANE = 256
_BLOCK_KEYS = ["pack", "part"]
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_DIGEST_ROW_BYTES = 160


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the document's group) and ``kept``.

    A group is a connected component of similar documents, and ``kept`` flags the rows with its
    minimum id. Duplicate rows get identical results, and texts are never truncated. A null text or
    one without words forms its own group. Rows with a null id are included, but null is the group
    id (and kept) only if the group has no other id. Empty input returns an empty DataFrame.
    """
    groups = _cluster_distinct_texts(docs, minhash).select(
        "digest", "n_shingles", "component_id"
    )
    labelled = frames.join_null_safe(docs, groups, {"digest": frames.text_digest()})
    group_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return labelled.withColumns(
        {"component_id": group_id, "kept": group_id.eqNullSafe(F.col("doc_id"))}
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, even if ids or rows repeat."""
    duplicates = _cluster_distinct_texts(docs, minhash).filter(
        "group_rows > 1 AND n_shingles > 0"
    )
    duplicates = broadcast_if_small(
        materialize(duplicates, "grouped-texts"), _DIGEST_ROW_BYTES
    )
    text_keys = {"digest": frames.text_digest()}
    singletons = frames.join_null_safe(docs, duplicates, text_keys, "left_anti")
    row_keys = text_keys | {"component_id": F.col("doc_id")}
    representatives = frames.join_null_safe(
        docs, duplicates.filter("leads"), row_keys, "left_semi"
    )
    return singletons.union(representatives.dropDuplicates(["text"]))


def _cluster_distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per distinct text with its group. ``leads`` flags the group representative."""
    texts = docs.select("doc_id", "text", frames.text_digest().alias("digest"))
    nodes = materialize(
        minhash.sketch(texts)
        .groupBy("digest", "n_shingles", "signature", "bands")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
        .withColumn("node", F.monotonically_increasing_id()),
        "minhash-nodes",
    )
    buckets = _find_colliding_buckets(nodes)
    nodes = nodes.drop("bands").withColumn("component", F.col("node"))
    for find_candidates in (
        _find_representative_candidates,
        _find_cross_group_candidates,
    ):
        candidates, blocks = find_candidates(buckets, nodes, minhash)
        nodes = _merge_components(
            nodes, _verify_candidates(candidates, blocks, texts, nodes, minhash)
        )

    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    groups = nodes.groupBy("component").agg(
        F.min(sort_key).alias("leader"), F.sum("rows").alias("group_rows")
    )
    return null_safe_join(nodes, groups, ["component"]).select(
        "digest",
        "n_shingles",
        "group_rows",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )


def _salt_count() -> Column:
    return F.ceil(F.count("*") / NODES_PER_LANE).alias("lanes")


def _hash_salt(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), "lanes").alias("lane")


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")


def _find_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return the entries of multi-node buckets, with each bucket's representative as ``first``."""
    entries = nodes.filter("n_shingles > 0").select(
        "node", F.explode("bands").alias("bucket")
    )
    colliding_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.count("*").alias("nodes"), _salt_count())
        .filter("nodes > 1")
        .drop("nodes")
    )
    return materialize(
        null_safe_join(entries, colliding_buckets, ["bucket"], "inner"),
        "bucket-entries",
    )


def _find_representative_candidates(
    buckets: DataFrame, nodes: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return (node, block) candidates and their blocks, each holding one bucket representative."""
    signatures = nodes.select("node", "signature")
    candidates = materialize(
        buckets.filter("node != first")
        .select("node", F.col("first").alias("pack"))
        .distinct()
        .join(signatures, "node")
        .join(signatures.toDF("pack", "other"), "pack")
        .filter(minhash.may_be_similar(F.col("signature"), F.col("other")))
        .select("node", "pack", F.lit(0).alias("part")),
        "visits",
    )
    return (
        candidates,
        candidates.select(F.col("pack").alias("node"), *_BLOCK_KEYS).distinct(),
    )


def _find_cross_group_candidates(
    buckets: DataFrame, nodes: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Pair each node with blocks holding a likely match from a higher-rank group in its bucket."""
    entries = _find_multi_group_buckets(buckets, nodes)
    members = entries.filter("rank != lowest")
    probes = entries.filter("rank != highest")
    blocks = _assign_blocks(members)
    block_signatures = (
        members.join(blocks, "node")
        .groupBy("bucket", _hash_salt(*_BLOCK_KEYS), *_BLOCK_KEYS)
        .agg(F.collect_list(F.struct("rank", "signature")).alias("hosts"))
    )

    def is_candidate(member: Column) -> Column:
        may_match = minhash.may_be_similar(F.col("signature"), member["signature"])
        return (member["rank"] > F.col("rank")) & may_match

    probes = probes.select("bucket", "node", "rank", "signature", _explode_salts())
    has_candidate = F.exists("hosts", is_candidate)
    candidates = null_safe_join(
        probes, block_signatures, ["bucket", "lane"], "inner", has_candidate
    )
    return (
        materialize(candidates.select("node", *_BLOCK_KEYS).distinct(), "visits"),
        blocks,
    )


def _find_multi_group_buckets(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the entries of buckets that span multiple groups. Larger groups rank higher."""
    sizes = nodes.groupBy("component").count().filter("count > 1")
    rank = F.struct(F.coalesce("count", F.lit(1)).alias("nodes"), "component").alias(
        "rank"
    )
    entries = buckets.join(
        null_safe_join(nodes, sizes, ["component"]).select("node", rank), "node"
    )
    entries = materialize(entries, "ranked-entries")
    multi_group_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("rank").alias("lowest"), F.max("rank").alias("highest"))
        .filter("lowest != highest")
    )
    entries = null_safe_join(entries, multi_group_buckets, ["bucket"], "inner")
    sketches = nodes.select("node", "n_shingles", "signature")
    return materialize(entries.join(sketches, "node"), "mixed-buckets")


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Group nodes by minimum neighbour id (``pack``), then split into bounded blocks (``part``)."""
    weight = F.greatest(F.max("n_shingles"), F.lit(PACK_SHINGLES // NODES_PER_LANE))
    nodes = entries.groupBy("node").agg(
        F.min("first").alias("pack"), weight.alias("weight")
    )
    part_counts = nodes.groupBy("pack").agg(
        F.ceil(F.sum("weight") / PACK_SHINGLES).alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    return materialize(
        null_safe_join(nodes, part_counts, ["pack"]).select("node", "pack", part),
        "packs",
    )


def _verify_candidates(
    candidates: DataFrame,
    blocks: DataFrame,
    texts: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Co-partition block and probe texts, and return edges between groups with a verified match."""
    salt_counts = candidates.groupBy(*_BLOCK_KEYS).agg(_salt_count())
    probes = null_safe_join(candidates, salt_counts, _BLOCK_KEYS).select(
        "node", *_BLOCK_KEYS, _hash_salt("node"), F.lit(True)
    )
    members = blocks.join(salt_counts, _BLOCK_KEYS).select(
        "node", *_BLOCK_KEYS, _explode_salts(), F.lit(False)
    )
    assignments = probes.union(members).toDF("node", *_BLOCK_KEYS, "lane", "is_guest")
    assignments = materialize(
        assignments.join(nodes.select("node", "digest", "component"), "node"), "seats"
    )
    required_digests = broadcast_if_small(
        assignments.select("digest"), _DIGEST_ROW_BYTES
    )
    return (
        texts.join(required_digests, "digest", "left_semi")
        .dropDuplicates(["digest"])
        .join(assignments, "digest")
        .select(
            *_BLOCK_KEYS, "lane", "is_guest", "component", frames.text().cast("binary")
        )
        .repartition(*_BLOCK_KEYS, "lane")
        .sortWithinPartitions(*_BLOCK_KEYS, "lane", "is_guest")
        .mapInArrow(partial(_compare_shingle_sets, minhash), "a long, b long")
    )


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges).toDF("component", "merged")
    merged_df = nodes.join(labels, "component", "left")
    merged_df = merged_df.withColumn(
        "component", F.coalesce("merged", "component")
    ).drop("merged")
    return materialize(merged_df, "merged-nodes")


def _compare_shingle_sets(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream probes against one in-memory block. Block rows must precede probes in each salt."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (*_, is_probe), group_rows in groupby(rows, key=lambda row: row[:-2]):
        shingle_sets = (
            (component, minhash.shingles(text)) for *_, component, text in group_rows
        )
        if not is_probe:
            block = _CandidateBlock(minhash, shingle_sets)
        elif edges := {
            (src, dst) for src, shingles in shingle_sets for dst in block.join(shingles)
        }:
            yield pa.record_batch(list(zip(*edges)), _EDGE_SCHEMA)


class _CandidateBlock:
    """Dictionary-encoded shingle sets and group ids for a block of nodes."""

    def __init__(
        self, minhash: MinHash, shingle_sets: Iterator[tuple[int, set[bytes]]]
    ):
        self._minhash, self._numbers = minhash, {}
        groups, sizes, shingle_ids = [], [], []
        for group, shingles in shingle_sets:
            groups.append(group)
            sizes.append(len(shingles))
            shingle_ids += [
                self._numbers.setdefault(shingle, len(self._numbers))
                for shingle in shingles
            ]
        self._groups, self._sizes, self._members = map(
            np.array, (groups, sizes, shingle_ids)
        )

    def join(self, shingles: set[bytes]) -> list[int]:
        """Return the groups matching a probe, merging them in place to avoid redundant edges."""
        in_probe = np.zeros(len(self._numbers) + 1, bool)
        in_probe[[self._numbers.get(shingle, -1) for shingle in shingles]] = True
        intersections = group_sums(
            in_probe[self._members], counts_to_offsets(self._sizes), np.int64
        )
        is_match = self._minhash.is_similar(
            intersections, len(shingles) + self._sizes - intersections
        )
        matched_groups = sorted(set(self._groups[is_match].tolist()))
        for group in matched_groups[1:]:
            self._groups[self._groups == group] = matched_groups[0]
        return matched_groups
