"""Per-video time series analytics, based on one observation per video and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.dates import month_label, utc_date
from trendmill.operators.distribution import descending_rank, cumulative_value_counts
from trendmill.operators.joins import null_safe_join
from trendmill.operators.observations import (
    group_by_video,
    collection_days,
    earliest_date_sort_key,
    first_row,
    counter_delta,
    last_row,
    count_trending_days,
    observations,
    video_window,
)
from trendmill.schemas import COUNTERS, FLAGS

GAIN_COLUMNS = dict(
    zip(COUNTERS, ("view_gain", "like_gain", "dislike_gain", "comment_gain"))
)
ATTRIBUTES = ("title", "channel_title", "category_id", *FLAGS)

_WHOLE_PARTITION = (Window.unboundedPreceding, Window.unboundedFollowing)


def compute_counter_gains(readings: DataFrame) -> DataFrame:
    """Compute each counter's delta since the video's previous observation, regardless of gaps."""
    deltas = observations(readings, COUNTERS).select(
        "video_id",
        "trending_date",
        F.lag("trending_date").over(video_window()).alias("previous_date"),
        *(
            counter_delta(counter).alias(gain_col)
            for counter, gain_col in GAIN_COLUMNS.items()
        ),
    )
    elapsed_days = F.datediff("trending_date", "previous_date")
    return deltas.withColumn("views_per_day", F.col("view_gain") / elapsed_days)


def find_trending_streaks(readings: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive trending days, ignoring days with no feed data."""
    daily_views = observations(readings, ["views"]).join(
        collection_days(readings), "trending_date"
    )
    # Gaps and islands: the running count of missed collection days is constant within a streak.
    streak_key = F.col("day_no") - F.row_number().over(video_window())
    streaks = (
        daily_views.withColumn("missed", streak_key)
        .groupBy("video_id", "missed")
        .agg(
            F.min("trending_date").alias("start_date"),
            F.max("trending_date").alias("end_date"),
            F.count("*").cast("int").alias("days_listed"),
            F.min_by("views", "trending_date").alias("start_views"),
            F.max_by("views", "trending_date").alias("end_views"),
        )
    )
    streak_window = Window.partitionBy("video_id").orderBy("start_date")
    return streaks.select(
        "video_id",
        F.row_number().over(streak_window).alias("run_no"),
        "start_date",
        "end_date",
        "days_listed",
        "start_views",
        "end_views",
        F.datediff("start_date", F.lag("end_date").over(streak_window)).alias(
            "days_since_previous"
        ),
    )


def summarize_lifecycles(readings: DataFrame) -> DataFrame:
    """Summarize each video's trending dates, number of trending days and view growth."""
    videos = group_by_video(readings).agg(
        first_row(["views", "publish_time"]).alias("first"),
        last_row(["views", "channel_title", "category_id"]).alias("last"),
        F.max(F.struct("views", earliest_date_sort_key(), "trending_date")).alias(
            "peak"
        ),
        F.size(count_trending_days()).alias("days_listed"),
    )
    return videos.select(
        "video_id",
        "last.channel_title",
        "last.category_id",
        F.col("first.trending_date").alias("first_date"),
        F.col("last.trending_date").alias("last_date"),
        "days_listed",
        F.col("first.views").alias("first_views"),
        F.col("last.views").alias("last_views"),
        F.col("peak.views").alias("peak_views"),
        F.when(F.col("peak.views").isNotNull(), F.col("peak.trending_date")).alias(
            "peak_date"
        ),
        F.datediff("first.trending_date", utc_date("first.publish_time")).alias(
            "days_to_trend"
        ),
    )


def build_attribute_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's ``ATTRIBUTES``. ``valid_to`` is exclusive."""
    attributes = F.struct(*ATTRIBUTES)
    flagged_observations = observations(readings, ATTRIBUTES).withColumns(
        {
            "changed": ~attributes.eqNullSafe(F.lag(attributes).over(video_window())),
            "row_no": F.row_number().over(video_window()),
            "rows": F.count("*").over(video_window().rowsBetween(*_WHOLE_PARTITION)),
        }
    )
    next_row_no = F.coalesce(F.lead("row_no").over(video_window()), F.col("rows") + 1)
    return flagged_observations.filter("changed").select(
        "video_id",
        F.row_number().over(video_window()).alias("version_no"),
        F.col("trending_date").alias("valid_from"),
        F.lead("trending_date").over(video_window()).alias("valid_to"),
        *ATTRIBUTES,
        (next_row_no - F.col("row_no")).cast("int").alias("days_listed"),
    )


def compute_rank_changes(readings: DataFrame) -> DataFrame:
    """Compute each video's daily rank by views and its change since the previous collection day."""
    daily_views = observations(readings, ["views"])
    ranks = cumulative_value_counts(daily_views, ["trending_date"], "views").select(
        "trending_date", "views", descending_rank().cast("int").alias("place")
    )
    ranked_videos = null_safe_join(daily_views, ranks, ["trending_date", "views"]).join(
        collection_days(readings), "trending_date"
    )
    days_apart = F.col("day_no") - F.lag("day_no").over(video_window())
    previous_rank = F.when(days_apart == 1, F.lag("place").over(video_window()))
    status = (
        F.when(days_apart == 1, "stayed")
        .when(days_apart > 1, "returned")
        .otherwise("new")
    )
    return ranked_videos.select(
        "trending_date",
        "video_id",
        "views",
        "place",
        previous_rank.alias("previous_place"),
        (previous_rank - F.col("place")).alias("places_gained"),
        status.alias("status"),
    )


def compute_cohort_retention(readings: DataFrame) -> DataFrame:
    """Compute retention by days since first trending, with cohorts by first trending month."""
    videos = group_by_video(readings).agg(
        F.min("trending_date").alias("first_date"), count_trending_days().alias("days")
    )
    retention_counts = (
        videos.select("first_date", F.explode("days").alias("day"))
        .groupBy(
            month_label("first_date").alias("cohort_month"),
            F.datediff("day", "first_date").alias("day_offset"),
        )
        .agg(F.count("*").alias("videos_listed"))
    )
    # Every video is present at offset 0, so the maximum count is the cohort size.
    cohort_size = F.max("videos_listed").over(Window.partitionBy("cohort_month"))
    return retention_counts.withColumns(
        {
            "cohort_videos": cohort_size,
            "listed_share": F.col("videos_listed") / cohort_size,
        }
    )
