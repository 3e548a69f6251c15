"""Tag analytics: totals, monthly rankings and the co-occurrence graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.concurrency import run_concurrently
from trendmill.functions.dates import previous_month_value, year_and_month
from trendmill.functions.tags import split_tags
from trendmill.operators.observations import last_observations
from trendmill.operators.pairs import frequent_pairs
from trendmill.operators.ranking import first_n
from trendmill.operators.rollups import TOTAL_COLUMNS, counter_totals
from trendmill.schemas import COUNTERS
from trendmill.sources.scratch import materialize


def compute_tag_totals(readings: DataFrame) -> DataFrame:
    """Count videos and channels and sum counters per tag, using each video's latest observation."""
    videos = last_observations(readings, [*COUNTERS, "channel_title", "tags"])
    channel_totals = (
        videos.withColumn("tag", F.explode(split_tags()))
        .groupBy("tag", "channel_title")
        .agg(F.count("*").alias("videos"), *counter_totals())
    )
    return channel_totals.groupBy("tag").agg(
        F.sum("videos").alias("videos"),
        F.count("channel_title").alias("channels"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS[1:]),
    )


def rank_monthly_tags(readings: DataFrame) -> DataFrame:
    """Return the top three tags by video count per category and month, with prior-month counts."""
    group_cols = ["category_id", "year", "month"]
    readings_with_month = readings.withColumn(
        "month", F.trunc("trending_date", "month")
    )
    tag_counts = (
        last_observations(readings_with_month, ["category_id", "tags"], per=["month"])
        .withColumns(year_and_month())
        .withColumn("tag", F.explode(split_tags()))
        .groupBy(*group_cols, "tag")
        .agg(F.count("*").alias("videos"))
    )
    previous_count = F.coalesce(
        previous_month_value("videos", ["tag", "category_id"]), F.lit(0)
    )
    counts_with_previous = tag_counts.withColumn("previous_videos", previous_count)
    top_tags = first_n(
        counts_with_previous, [F.desc("videos"), "tag"], within=group_cols
    )
    return top_tags.select(*group_cols, "place", "tag", "videos", "previous_videos")


def build_video_tag_graph(readings: DataFrame) -> DataFrame:
    """Materialize the video-tag edge list: one row per ``tag`` in each video's latest observation.

    Videos get a surrogate key, ``video_no``, which is cheaper to shuffle and sort than their id.
    """
    videos = last_observations(readings, ["tags"])
    keyed_videos = videos.withColumn("video_no", F.monotonically_increasing_id())
    video_tags = keyed_videos.select("video_no", F.explode(split_tags()).alias("tag"))
    return materialize(video_tags, "video-tags")


def compute_tag_cooccurrence(readings: DataFrame, min_videos: int = 3) -> DataFrame:
    """Compute support and lift for tag pairs that co-occur in at least ``min_videos`` videos."""
    video_tags = build_video_tag_graph(readings)
    tagged_video_count = video_tags.agg(F.count_distinct("video_no")).scalar()
    pairs = frequent_pairs(video_tags, "video_no", "tag", min_videos).toDF(
        "tag_a", "tag_b", "videos_both", "videos_a", "videos_b"
    )
    support_ab, support_a, support_b = (
        F.col(name).cast("double") for name in ("videos_both", "videos_a", "videos_b")
    )
    return pairs.withColumn(
        "lift", support_ab * tagged_video_count / (support_a * support_b)
    )


def compute_tag_pagerank(
    readings: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the tag co-occurrence graph, weighting edges by shared video count.

    The iterations never build tag-to-tag edges. Each tag contributes its score divided by its
    weighted degree to its videos, then receives each video's total minus its own contribution.
    This keeps each iteration linear in the number of video-tag pairs.
    """
    video_tags = build_video_tag_graph(readings)
    scores, duplicate_edge_counts = run_concurrently(
        readings.sparkSession,
        lambda: _compute_scaled_pagerank(video_tags, iterations, damping),
        lambda: _count_duplicate_edges(video_tags),
    )
    return scores.join(duplicate_edge_counts, "tag", "left").select(
        "tag",
        (F.col("strength") - F.coalesce("repeats", F.lit(0))).alias("neighbours"),
        "strength",
        (F.col("score") / scores.agg(F.count("*")).scalar()).alias("score"),
    )


def _compute_scaled_pagerank(
    video_tags: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted degree (``strength``) and PageRank ``score`` of each non-isolated tag.

    Scores are multiplied by the number of non-isolated tags.
    """
    per_video_window = Window.partitionBy("video_no")
    scores = materialize(
        video_tags.withColumn("partners", F.count("*").over(per_video_window) - 1)
        .groupBy("tag")
        .agg(F.sum("partners").alias("strength"), F.lit(1.0).alias("score"))
        .filter(F.col("strength") > 0),
        "tag-scores",
    )
    contribution = F.col("score") / F.col("strength")
    incoming_score = F.sum(contribution).over(per_video_window) - contribution
    updated_score = (1 - damping + damping * F.sum("received")).alias("score")
    for _ in range(iterations):
        edge_contributions = video_tags.join(scores, "tag").withColumn(
            "received", incoming_score
        )
        scores = materialize(
            edge_contributions.groupBy("tag", "strength").agg(updated_score),
            "tag-scores",
        )
    return scores


def _count_duplicate_edges(video_tags: DataFrame) -> DataFrame:
    """Count each tag's duplicate edges as ``repeats``.

    ``strength`` counts a neighbour once per shared video, so subtracting ``repeats`` gives the
    number of distinct neighbours.
    """
    return materialize(
        frequent_pairs(video_tags, "video_no", "tag", min_support=2)
        .select(F.explode(F.array("a", "b")).alias("tag"), "support")
        .groupBy("tag")
        .agg(F.sum(F.col("support") - 1).alias("repeats")),
        "repeated-links",
    )
