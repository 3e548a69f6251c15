"""Exact topic assignment by weighted tag voting, without materializing every vote.

A popular tag has many videos and votes for many topics, so one row per video-topic pair takes
quadratic space. However, a tag's total vote weight is small, so only a few votes are large. As in
the threshold algorithm (Fagin, Lotem and Naor, 2001), each video reads the top votes of each tag
and uses the next highest as an upper bound on the unread ones. There are three possible outcomes:

* no other topic can beat the leading candidate, so it is assigned;
* some topics already seen can, so exact votes are looked up for only these ``rivals``;
* an unseen topic can, so the video is marked ``undecided`` and retried at a greater depth.

Videos are hash-partitioned into blocks, so a tag's votes are shuffled per block, not per video.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.ranking import first_n
from trendmill.sources.scratch import materialize

# These settings affect performance only, never the result.
INITIAL_DEPTH = 32
_DEPTH_MULTIPLIER = 16
_VOTES_PER_BLOCK = 1 << 24
_VOTES_PER_BATCH = 1 << 18

_MEMBER_COLUMNS = ("video_no", "tags", "topic_id")
_TALLY_SCHEMA = (
    "video_no bigint, tags array<bigint>, topic_id bigint, undecided boolean, "
    "rivals array<struct<candidate: bigint, counted: bigint>>, unread_tags array<bigint>"
)


def assign_topics(
    members: DataFrame, votes: DataFrame, num_tag_uses: int, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Assign each video the ``topic_id`` with the most votes, breaking ties by highest id.

    ``members`` has ``video_no``, the current ``topic_id`` and the tag numbers in ``tags``, with
    ``num_tag_uses`` video-tag pairs in total. For each ``tag_no`` and ``candidate`` topic,
    ``votes`` has a positive integer ``vote`` and an ``own_vote`` (at most ``vote``) that applies to
    videos already in that topic. Both DataFrames must be materialized. A video with no votes keeps
    its current topic.
    """
    decided = []
    while num_tag_uses or not decided:
        tallies = materialize(
            _tally_votes(members, votes, num_tag_uses, depth), "tallies"
        )
        decided.append(tallies.filter("NOT undecided"))
        members = tallies.filter("undecided")
        depth = depth * _DEPTH_MULTIPLIER
        num_tag_uses = members.agg(F.sum(F.size("tags"))).first()[0]
    tallies = reduce(DataFrame.union, decided)
    needs_rescore = F.size("rivals") > 0
    resolved = tallies.filter(~needs_rescore).select(*_MEMBER_COLUMNS)
    return resolved.unionByName(
        _rescore_candidates(tallies.filter(needs_rescore), votes)
    )


def _tally_votes(
    members: DataFrame, votes: DataFrame, num_tag_uses: int, depth: int
) -> DataFrame:
    """Cogroup each block of videos with the top ``depth`` votes of its tags and tally them."""
    within_depth = F.col("place") <= depth
    top_votes = first_n(
        votes, [F.desc("vote"), F.desc("candidate")], ["tag_no"], depth + 1
    )
    ballots = top_votes.groupBy("tag_no").agg(
        F.collect_list(
            F.when(within_depth, F.struct("candidate", "vote", "own_vote"))
        ).alias("read"),
        F.max(F.when(~within_depth, F.col("vote"))).alias("bound"),
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(num_tag_uses * depth / _VOTES_PER_BLOCK))
    block_id = F.pmod(F.xxhash64("video_no"), F.lit(num_blocks))
    block_tags = members.select(
        block_id.alias("to_block"), F.explode("tags").alias("tag_no")
    ).distinct()
    ballots_by_block = block_tags.join(ballots, "tag_no", "left").groupBy("to_block")
    videos_by_block = members.select(block_id.alias("block"), *_MEMBER_COLUMNS).groupBy(
        "block"
    )
    return videos_by_block.cogroup(ballots_by_block).applyInArrow(
        _tally_block, _TALLY_SCHEMA
    )


def _rescore_candidates(tallies: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the votes of partially read tags to each candidate's partial score and pick the best."""
    is_current_topic = F.col("candidate") == F.col("topic_id")
    remaining_votes = F.sum(
        F.when(is_current_topic, F.col("own_vote")).otherwise(F.col("vote"))
    )
    winners = (
        tallies.select("video_no", "topic_id", "unread_tags", F.inline("rivals"))
        .withColumn("tag_no", F.explode("unread_tags"))
        .join(votes, ["tag_no", "candidate"], "left")
        .groupBy("video_no", "candidate")
        .agg((F.max("counted") + F.coalesce(remaining_votes, F.lit(0))).alias("votes"))
        .groupBy("video_no")
        .agg(F.max(F.struct("votes", "candidate"))["candidate"].alias("topic_id"))
    )
    return tallies.select("video_no", "tags").join(winners, "video_no")


def _tally_block(videos: pa.Table, ballots: pa.Table) -> pa.Table:
    vote_index = _BlockVoteIndex(ballots.sort_by("tag_no"))
    max_votes = len(pc.list_flatten(videos["tags"])) * int(
        vote_index.lengths.max(initial=1)
    )
    batches = videos.to_batches(
        max(1, len(videos) * _VOTES_PER_BATCH // max(max_votes, 1))
    )
    return pa.concat_tables(map(vote_index.tally, batches))


class _BlockVoteIndex:
    """One block's top votes, flattened in tag order, with each tag's bound on its unread votes."""

    def __init__(self, ballots: pa.Table):
        self.tags = ballots["tag_no"].to_numpy()
        self.bounds = ballots["bound"].fill_null(0).to_numpy()
        self.lengths = pc.list_value_length(ballots["read"]).fill_null(0).to_numpy()
        self.ends = np.cumsum(self.lengths)
        vote_columns = pc.list_flatten(ballots["read"]).flatten()
        candidates, self.votes, self.own_votes = (
            column.to_numpy() for column in vote_columns
        )
        self.topics, self.choices = np.unique(candidates, return_inverse=True)

    def tally(self, videos: pa.RecordBatch) -> pa.Table:
        """Tally votes into ``_TALLY_SCHEMA`` rows. Only a clear winner replaces ``topic_id``."""
        num_videos = len(videos)
        topic_ids = videos["topic_id"].to_numpy().copy()
        tag_video_idx = np.repeat(
            np.arange(num_videos), videos["tags"].value_lengths().to_numpy()
        )
        tag_idx = np.searchsorted(self.tags, videos["tags"].flatten().to_numpy())
        lengths = self.lengths[tag_idx]
        bounds = self.bounds[tag_idx]
        unread_bound = _sum_by_group(tag_video_idx, bounds, num_videos)

        vote_idx = np.arange(lengths.sum()) + np.repeat(
            self.ends[tag_idx] - np.cumsum(lengths), lengths
        )
        vote_video_idx = np.repeat(tag_video_idx, lengths)
        topic_idx = self.choices[vote_idx]
        votes = np.where(
            self.topics[topic_idx] == topic_ids[vote_video_idx],
            self.own_votes[vote_idx],
            self.votes[vote_idx],
        )
        vote_bounds = np.repeat(bounds, lengths)

        pair_keys, pair_idx = np.unique(
            vote_video_idx * len(self.topics) + topic_idx, return_inverse=True
        )
        video_idx = pair_keys // len(self.topics)
        candidates = self.topics[pair_keys % len(self.topics)]
        lower_bound = _sum_by_group(pair_idx, votes, len(pair_keys))
        upper_bound = (
            lower_bound
            + unread_bound[video_idx]
            - _sum_by_group(pair_idx, vote_bounds, len(pair_keys))
        )
        partial_score = _sum_by_group(
            pair_idx, votes * (vote_bounds == 0), len(pair_keys)
        )

        best_score = np.zeros(num_videos, np.int64)
        best_topic = np.full(num_videos, np.iinfo(np.int64).min)
        np.maximum.at(best_score, video_idx, lower_bound)
        is_best = lower_bound == best_score[video_idx]
        np.maximum.at(best_topic, video_idx[is_best], candidates[is_best])
        can_win = (
            upper_bound + (candidates >= best_topic[video_idx]) > best_score[video_idx]
        )
        undecided = unread_bound >= np.maximum(best_score, 1)
        needs_rescore = ~undecided & (
            np.bincount(video_idx[can_win], minlength=num_videos) > 1
        )

        is_rival = can_win & needs_rescore[video_idx]
        needs_lookup = (bounds > 0) & needs_rescore[tag_video_idx]
        rivals = pa.StructArray.from_arrays(
            [candidates[is_rival], partial_score[is_rival]], ["candidate", "counted"]
        )
        return pa.table(
            {
                "video_no": videos["video_no"],
                "tags": videos["tags"],
                "topic_id": np.where(
                    undecided | needs_rescore | (best_score == 0), topic_ids, best_topic
                ),
                "undecided": undecided,
                "rivals": _collect_by_group(video_idx[is_rival], rivals, num_videos),
                "unread_tags": _collect_by_group(
                    tag_video_idx[needs_lookup],
                    pa.array(self.tags[tag_idx[needs_lookup]]),
                    num_videos,
                ),
            }
        )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    totals = np.zeros(num_groups, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def _collect_by_group(
    sorted_group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.Array:
    offsets = np.searchsorted(sorted_group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
