"""Grouped reports ranked independently for each year or month.

The published reports rank each category across all periods and include a video only in its last
month of each year. These lists rank within each period, using that period's snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.dates import month_label, year_and_month
from trendmill.functions.metrics import like_dislike_ratio, user_interaction
from trendmill.operators.snapshots import Grain, latest_readings
from trendmill.reports.catalog import (
    CATEGORY_MONTHLY,
    CATEGORY_YEARLY,
    LIKE_RATIO_MONTHLY,
    Report,
)
from trendmill.reports.lists import rank_groups, section_metric
from trendmill.sources.scratch import materialize

_VIDEO_COLUMNS = ("video_id", "title", "channel_title", "trending_date")


def rank_per_period(snapshot_df: DataFrame, report: Report, grain: Grain) -> DataFrame:
    """Rank a materialized snapshot per year or month for a grouped report, adding ``metric``."""
    period_cols = ["year"] if grain == "year" else ["year", "month"]
    ranked_df = rank_groups(
        snapshot_df.withColumns(year_and_month()), report, per=period_cols
    )
    return ranked_df.withColumn("metric", section_metric(report.sections))


def _rank_readings(readings: DataFrame, report: Report, grain: Grain) -> DataFrame:
    snapshot_df = latest_readings(readings.drop("tags", "publish_time"), grain)
    derived_cols = {
        "user_interaction": user_interaction(),
        "like_dislike_ratio": like_dislike_ratio(),
        "trending_month": month_label(),
    }
    materialized_df = materialize(snapshot_df, f"{grain}-snapshot")
    return rank_per_period(materialized_df.withColumns(derived_cols), report, grain)


def category_leaders_by_year(readings: DataFrame) -> DataFrame:
    """Return the top 3 videos per category and year by views, comments, likes and interaction."""
    group_keys = ["category_id", "year"]
    ranked_df = _rank_readings(readings, CATEGORY_YEARLY, "year")
    return ranked_df.select(
        "section", *group_keys, "place", *_VIDEO_COLUMNS, F.col("metric").cast("long")
    )


def category_leaders_by_month(readings: DataFrame) -> DataFrame:
    """Return the top 3 videos per category and month by views, likes and dislikes."""
    group_keys = ["category_id", "year", "month"]
    ranked_df = _rank_readings(readings, CATEGORY_MONTHLY, "month")
    return ranked_df.select(
        "section", *group_keys, "place", *_VIDEO_COLUMNS, F.col("metric").cast("long")
    )


def like_ratio_leaders_by_month(readings: DataFrame) -> DataFrame:
    """Return the 3 most liked and 3 most disliked videos per month."""
    group_keys = ["year", "month"]
    ranked_df = _rank_readings(readings, LIKE_RATIO_MONTHLY, "month")
    rating_cols = ["likes", "dislikes", "like_dislike_ratio"]
    return ranked_df.select(
        "section", *group_keys, "place", *_VIDEO_COLUMNS, *rating_cols
    )
