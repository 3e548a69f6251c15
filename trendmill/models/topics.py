"""Discover topics, finer-grained than categories, from the tags that videos share.

Runs label propagation on the bipartite video-tag graph. The number of topics is not fixed in
advance, the vocabulary is not truncated, and all votes are counted. Propagation stops when
modularity (Barber, 2007) no longer improves.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.tags import split_tags
from trendmill.models.votes import assign_topics
from trendmill.operators.joins import null_safe_join
from trendmill.operators.observations import last_observations
from trendmill.operators.ranking import first_n
from trendmill.sources.scratch import materialize

log = logging.getLogger(__name__)

TAGS_PER_DESCRIPTION = 5


def discover_topics(readings: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign a topic to each video.

    Returns ``video_id``, ``category_id`` (for comparison only), ``topic_id``, ``topic_tags`` (the
    topic's most distinctive tags) and ``topic_videos`` (its size). Videos that share no tags with
    other videos get a null topic. Iteration stops when modularity, which ranges from 0 to 1,
    improves by less than ``tolerance``.
    """
    videos = materialize(
        last_observations(readings, ["category_id", "tags"]).select(
            F.monotonically_increasing_id().alias("video_no"),
            "video_id",
            "category_id",
            split_tags().alias("tags"),
        ),
        "tagged-videos",
    )
    edges = videos.select("video_no", F.explode("tags").alias("tag"))
    shared_tags = (
        edges.groupBy("tag").agg(F.count("*").alias("carriers")).filter("carriers > 1")
    )
    indexed_tags = shared_tags.withColumn("tag_no", F.monotonically_increasing_id())
    shared_tags = materialize(indexed_tags, "shared-tags")

    assignments = materialize(
        _initialize_topics(edges.join(shared_tags, "tag"), videos.count()),
        "topic-members",
    )
    num_edges = shared_tags.agg(F.sum("carriers")).first()[0] or 1
    affinities, modularity = _compute_affinities(assignments, shared_tags, num_edges)
    gain = tolerance
    while gain >= tolerance:
        new_assignments = materialize(
            assign_topics(assignments, _compute_votes(affinities), num_edges),
            "topic-members",
        )
        new_affinities, new_modularity = _compute_affinities(
            new_assignments, shared_tags, num_edges
        )
        if (gain := new_modularity - modularity) >= 0:
            assignments = new_assignments
            affinities = new_affinities
            modularity = new_modularity
        log.info("modularity of the topics: %.4f", modularity)

    topics = assignments.select("video_no", "topic_id")
    topic_sizes = topics.groupBy("topic_id").agg(F.count("*").alias("topic_videos"))
    topic_summaries = _describe_topics(affinities.join(shared_tags, "tag_no")).join(
        topic_sizes, "topic_id"
    )
    topics = topics.join(materialize(topic_summaries, "topics"), "topic_id")
    return videos.join(topics, "video_no", "left").drop("video_no", "tags")


def _initialize_topics(edges: DataFrame, num_videos: int) -> DataFrame:
    """Seed each video's topic from a mid-frequency tag, and collect its tag ids as ``tags``.

    A rare tag would connect too few videos and a common one too many.
    """
    distance_from_mid_frequency = F.abs(
        F.log(F.col("carriers") / F.sqrt(F.lit(num_videos)))
    )
    seed_tag = F.min(
        F.struct(distance_from_mid_frequency, F.xxhash64("tag").alias("id"))
    )
    tags = F.collect_list("tag_no").alias("tags")
    return (
        edges.repartition("video_no")
        .groupBy("video_no")
        .agg(tags, seed_tag["id"].alias("topic_id"))
    )


def _compute_affinities(
    assignments: DataFrame, tags: DataFrame, num_edges: int
) -> tuple[DataFrame, float]:
    """Compute ``excess`` per tag and topic: the video count minus that expected from topic size.

    Without this correction, a popular tag would pull every video into the largest topic. Also
    returns the modularity: the sum of each tag's maximum excess, divided by the number of edges.
    """
    edges = assignments.select(F.explode("tags").alias("tag_no"), "topic_id")
    tag_topic_counts = edges.groupBy("tag_no", "topic_id").count()
    topic_shares = assignments.groupBy("topic_id").agg(
        (F.sum(F.size("tags")) / num_edges).alias("share")
    )
    excess = (F.col("count") - F.col("carriers") * F.col("share")).alias("excess")
    joined = null_safe_join(tag_topic_counts, topic_shares, ["topic_id"]).join(
        tags, "tag_no"
    )
    affinities = joined.select("tag_no", "carriers", "topic_id", excess)
    affinities = materialize(affinities, "affinities")
    max_excess = affinities.groupBy("tag_no").agg(
        F.max("excess").cast("decimal(28, 6)").alias("excess")
    )
    return (
        affinities,
        float(max_excess.agg(F.sum("excess")).first()[0] or 0) / num_edges,
    )


def _compute_votes(affinities: DataFrame) -> DataFrame:
    """Compute each tag's votes for the topics in which it has a positive excess.

    ``own_vote`` excludes the contribution of the video being assigned.
    """

    def vote_weight(self_count: int) -> Column:
        weight = F.greatest(F.col("excess") - self_count, F.lit(0.0)) / (
            F.col("carriers") + 1
        )
        # Integer sums are order-independent, which keeps topic assignment deterministic.
        return (weight * 1e9).cast("long")

    candidate = F.col("topic_id").alias("candidate")
    votes = affinities.select(
        "tag_no",
        candidate,
        vote_weight(0).alias("vote"),
        vote_weight(1).alias("own_vote"),
    )
    return votes.filter("vote > 0")


def _describe_topics(affinities: DataFrame) -> DataFrame:
    top_tags = first_n(
        affinities, [F.desc("excess"), "tag"], ["topic_id"], TAGS_PER_DESCRIPTION
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"]
    return top_tags.groupBy("topic_id").agg(
        F.array_join(sorted_tags, "|").alias("topic_tags")
    )
