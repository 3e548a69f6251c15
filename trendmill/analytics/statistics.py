"""Exact video statistics. Percentiles are computed from histograms to avoid collecting groups."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.dates import utc_date, utc_hour
from trendmill.functions.metrics import days_since_publishing
from trendmill.operators.distribution import (
    percentile,
    descending_rank,
    cumulative_value_counts,
)
from trendmill.operators.joins import null_safe_join
from trendmill.operators.observations import (
    group_by_video,
    first_observations,
    last_observations,
    last_row,
    count_trending_days,
)
from trendmill.schemas import COUNTERS, FLAGS
from trendmill.sources.scratch import materialize


def compute_days_to_trend(readings: DataFrame) -> DataFrame:
    """Summarize the days from a video's publish date to its first trending date, per category.

    Videos with a null or negative delay are excluded.
    """
    delay = F.col("delay")
    video_count = F.col("equal")
    delays = (
        first_observations(readings, ["category_id", "publish_time"])
        .select("category_id", days_since_publishing().alias("delay"))
        .filter(delay >= 0)
    )
    return (
        cumulative_value_counts(delays, ["category_id"], "delay")
        .groupBy("category_id")
        .agg(
            F.sum(video_count).alias("videos"),
            F.sum(F.when(delay == 0, video_count).otherwise(0)).alias(
                "same_day_videos"
            ),
            (F.sum(delay * video_count) / F.sum(video_count)).alias("mean_days"),
            percentile("delay", 0.5).alias("median_days"),
            percentile("delay", 0.9).alias("p90_days"),
            F.max(delay).alias("max_days"),
        )
    )


def rank_videos_within_category(readings: DataFrame) -> DataFrame:
    """Compute each video's rank, percentile and ratio to the median by views in its category."""
    videos = materialize(
        last_observations(readings, ["views", "category_id"])
        .filter(F.col("views").isNotNull())
        .drop("trending_date"),
        "video-views",
    )
    histogram = cumulative_value_counts(videos, ["category_id"], "views")
    medians = histogram.groupBy("category_id").agg(
        percentile("views", 0.5).alias("median")
    )
    videos_with_counts = null_safe_join(videos, histogram, ["category_id", "views"])
    return null_safe_join(videos_with_counts, medians, ["category_id"]).select(
        "video_id",
        "category_id",
        "views",
        descending_rank().alias("place"),
        (F.col("before") / F.col("total")).alias("share_below"),
        F.try_divide("views", "median").alias("times_median"),
    )


def summarize_by_publish_time(readings: DataFrame) -> DataFrame:
    """Summarize video performance by UTC publish weekday (1 is Monday) and hour."""
    group_cols = ["weekday", "publish_hour"]
    videos = materialize(
        group_by_video(readings)
        .agg(
            last_row(["views", "publish_time"]).alias("last"),
            F.size(count_trending_days()).alias("days"),
        )
        .filter(F.col("last.publish_time").isNotNull())
        .select(
            (F.weekday(utc_date("last.publish_time")) + 1).alias("weekday"),
            utc_hour("last.publish_time").alias("publish_hour"),
            "last.views",
            "days",
        ),
        "video-slots",
    )
    means = videos.groupBy(*group_cols).agg(
        F.count("*").alias("videos"),
        F.avg("views").alias("mean_views"),
        F.avg("days").alias("mean_days_listed"),
    )
    medians = (
        cumulative_value_counts(
            videos.filter(F.col("views").isNotNull()), group_cols, "views"
        )
        .groupBy(*group_cols)
        .agg(percentile("views", 0.5).alias("median_views"))
    )
    return means.join(medians, group_cols, "left").select(
        *group_cols, "videos", "mean_views", "median_views", "mean_days_listed"
    )


def _log_correlation(col_a: str, col_b: str) -> Column:
    """Compute Pearson's r of ln(1 + col_a) and ln(1 + col_b).

    Avoids ``corr``, which fails on a constant column in ANSI mode.
    """
    log_a, log_b = F.log1p(col_a), F.log1p(col_b)
    has_variance = (F.min(col_a) < F.max(col_a)) & (F.min(col_b) < F.max(col_b))
    return F.when(
        has_variance,
        F.try_divide(
            F.covar_pop(log_a, log_b), F.stddev_pop(log_a) * F.stddev_pop(log_b)
        ),
    )


def compute_counter_correlations(readings: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the log-transformed counters per category.

    Includes only videos with four non-null, non-negative counters and comments and ratings enabled.
    """
    videos = last_observations(readings, [*COUNTERS, "category_id", *FLAGS])
    for condition in [
        *(F.col(name) >= 0 for name in COUNTERS),
        *(~F.col(name) for name in FLAGS),
    ]:
        videos = videos.filter(condition)
    correlation_aggs = [
        F.struct(
            F.lit(counter_a).alias("counter_a"),
            F.lit(counter_b).alias("counter_b"),
            F.count("*").alias("videos"),
            _log_correlation(counter_a, counter_b).alias("correlation"),
        )
        for counter_a, counter_b in combinations(COUNTERS, 2)
    ]
    correlations = videos.groupBy("category_id").agg(
        F.array(*correlation_aggs).alias("pairs")
    )
    return correlations.select("category_id", F.inline("pairs"))
