"""Channel analytics: top videos, approval, rolling activity, historical rankings and renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.metrics import wilson_lower_bound, user_interaction
from trendmill.operators.components import connected_components
from trendmill.operators.joins import null_safe_join, join_selected_keys
from trendmill.operators.observations import counter_delta, observations, video_window
from trendmill.operators.ranking import first_n, top_ranked
from trendmill.operators.rollups import rollup
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_days, latest_readings
from trendmill.sources.scratch import materialize


def rank_top_videos(readings: DataFrame) -> DataFrame:
    """Return each channel's top three videos by user interaction, with their share of its total."""
    videos = latest_readings(readings).select(
        "channel_title",
        "video_id",
        "title",
        user_interaction().alias("user_interaction"),
    )
    videos = materialize(videos, "channel-videos").filter(
        F.col("user_interaction").isNotNull()
    )
    totals = videos.groupBy("channel_title").agg(
        F.sum("user_interaction").alias("total")
    )
    top_videos = top_ranked(videos, by=["user_interaction"], within=["channel_title"])
    return null_safe_join(top_videos, totals, ["channel_title"]).select(
        "channel_title",
        "place",
        "video_id",
        "title",
        "user_interaction",
        F.try_divide("user_interaction", "total").alias("channel_share"),
    )


def rank_channels_by_approval(readings: DataFrame) -> DataFrame:
    """Return the three most liked and three most disliked channels by Wilson lower bound.

    A raw like ratio would rank a channel with a single like above one with a million likes and one
    dislike, whereas ``wilson_lower_bound`` penalizes small samples. Only videos with ratings
    enabled and non-null, non-negative like and dislike counts are included.
    """
    has_valid_ratings = (
        ~F.col("ratings_disabled") & (F.col("likes") >= 0) & (F.col("dislikes") >= 0)
    )
    vote_cols = ["total_likes", "total_dislikes"]
    channel_cols = ["channel_title", "total_videos", *vote_cols]
    score_exprs = {
        "most_liked": wilson_lower_bound(*vote_cols),
        "most_disliked": wilson_lower_bound(*reversed(vote_cols)),
    }
    scores = (
        rollup(latest_readings(readings).filter(has_valid_ratings), ["channel_title"])
        .withColumns(score_exprs)
        .unpivot(channel_cols, list(score_exprs), "section", "assured_share")
        .filter(F.col("assured_share").isNotNull())
    )
    top_channels = first_n(
        scores, [F.desc("assured_share"), "channel_title"], ["section"]
    )
    return top_channels.select("section", "place", *channel_cols, "assured_share")


def compute_rolling_activity(readings: DataFrame, days: int = 28) -> DataFrame:
    """Compute view gains and distinct video counts per channel and day over the trailing ``days``.

    The distinct count is exact without multiplying rows by the window length. Each observation
    emits +1 on its date and -1 when it expires or is superseded by the video's next observation in
    that channel, so the count is a running sum of these deltas, with one row per day.
    """
    day = F.col("trending_date")
    next_day = F.lead(day).over(
        Window.partitionBy("video_id", "channel_title").orderBy(day)
    )
    intervals = (
        observations(readings, ["views", "channel_title"])
        .withColumns(
            {
                "gain": counter_delta("views"),
                "leaves": F.least(F.date_add(day, days), next_day),
            }
        )
        .filter(F.col("channel_title").isNotNull())
    )
    events = intervals.select(
        "channel_title",
        F.stack(
            F.lit(2), day, F.lit(1), "gain", "leaves", F.lit(-1), F.lit(None)
        ).alias("trending_date", "change", "gain"),
    )
    channel_days = events.groupBy("channel_title", day).agg(
        F.count_if(F.col("change") > 0).alias("videos"),
        F.coalesce(F.sum("gain"), F.lit(0)).alias("view_gain"),
        F.sum("change").alias("change"),
    )
    channel_window = Window.partitionBy("channel_title").orderBy(F.unix_date(day))
    rolling_metrics = {
        f"view_gain_{days}d": F.sum("view_gain").over(
            channel_window.rangeBetween(1 - days, 0)
        ),
        f"videos_{days}d": F.sum("change").over(channel_window),
    }
    return (
        channel_days.withColumns(rolling_metrics)
        .filter(F.col("videos") > 0)
        .drop("change")
    )


def rank_channels_at_month_end(readings: DataFrame) -> DataFrame:
    """Return the top three channels by total views as of each month end.

    To avoid reprocessing the feed for every month, a video's latest readings of a month are added
    to their channel's totals in that month and retracted in the month of its next readings. A
    channel's totals are then a running sum of its monthly deltas.
    """
    month = F.trunc("trending_date", "month")
    latest_dates = latest_days(readings, "month")
    intervals = latest_dates.withColumns(
        {"enters": month, "leaves": F.lead(month).over(video_window())}
    )
    events = join_selected_keys(readings, intervals, VIDEO_DAY_KEY).select(
        "channel_title",
        "views",
        F.stack(F.lit(2), "enters", F.lit(1), "leaves", F.lit(-1)).alias(
            "month", "sign"
        ),
    )
    sign = F.col("sign").cast("long")
    delta_exprs = {
        "total_videos": sign,
        "known_views": F.when(F.col("views").isNotNull(), sign),
        "total_views": sign * F.col("views"),
    }
    monthly_deltas = (
        events.filter(F.col("month").isNotNull())
        .groupBy("channel_title", "month")
        .agg(*(F.sum(delta).alias(name) for name, delta in delta_exprs.items()))
    )

    channel_window = Window.partitionBy("channel_title").orderBy("month")
    running_totals = monthly_deltas.withColumns(
        {
            **{name: F.sum(name).over(channel_window) for name in delta_exprs},
            "until": F.add_months(F.lead("month").over(channel_window), -1),
        }
    )
    last_month = readings.agg(F.max(month)).scalar()
    months = F.sequence(
        "month", F.coalesce("until", last_month), F.expr("INTERVAL 1 MONTH")
    )
    monthly = (
        running_totals.filter(F.col("total_videos") > 0)
        .withColumn("months", months)
        .withColumn("month", F.explode_outer("months"))
        .select(
            F.last_day("month").alias("as_of"),
            "channel_title",
            "total_videos",
            F.when(F.col("known_views") > 0, F.col("total_views")).alias("total_views"),
        )
    )
    top_channels = first_n(
        monthly, [F.desc_nulls_last("total_views"), "channel_title"], ["as_of"]
    )
    return top_channels.select(
        "as_of", "place", "channel_title", "total_videos", "total_views"
    )


def group_renamed_channels(readings: DataFrame) -> DataFrame:
    """Group renamed channels into families: connected components of titles that share a video.

    Returns each title with its family's minimum title, title count, video count and views. Each
    video links its titles to its minimum title, giving the same components as linking every pair.
    """
    titled_df = observations(readings, ["views", "channel_title"]).filter(
        F.col("channel_title") != ""
    )
    videos = titled_df.groupBy("video_id").agg(
        F.collect_set("channel_title").alias("titles"),
        F.max_by("views", "trending_date").alias("views"),
    )
    is_anchor = F.col("channel_title") == F.col("anchor")
    edges = materialize(
        videos.withColumn("anchor", F.array_min("titles"))
        .withColumn("channel_title", F.explode("titles"))
        .groupBy("channel_title", "anchor")
        .agg(
            F.count_if(is_anchor).alias("videos"),
            F.sum(F.when(is_anchor, F.col("views"))).alias("views"),
        ),
        "channel-links",
    )
    components = connected_components(
        edges.select("channel_title", "anchor").toDF("a", "b")
    )
    titles = (
        edges.groupBy("channel_title")
        .agg(F.sum("videos").alias("videos"), F.sum("views").alias("views"))
        .join(components, F.col("channel_title") == F.col("node"), "left")
        .withColumn("family", F.coalesce("component", "channel_title"))
    )
    totals = titles.groupBy("family").agg(
        F.min("channel_title").alias("family_title"),
        F.count("*").alias("family_titles"),
        F.sum("videos").alias("family_videos"),
        F.sum("views").alias("family_views"),
    )
    return null_safe_join(
        titles.select("channel_title", "family"), totals, ["family"]
    ).drop("family")
