"""Time-series and statistics jobs for videos, channels and categories."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.analytics import categories, channels, statistics, timelines
from trendmill.operators.lookup import with_category
from trendmill.plans.inputs import load_lookup, load_readings


def daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to deltas between each video's consecutive observations."""
    return timelines.compute_counter_gains(load_readings(spark, data_dir))


def trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's trending streaks and the gaps between them."""
    return timelines.find_trending_streaks(load_readings(spark, data_dir))


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each video's first trending date, trending duration and growth."""
    return timelines.summarize_lifecycles(load_readings(spark, data_dir))


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, channel, category and flags."""
    return timelines.build_attribute_history(load_readings(spark, data_dir))


def daily_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's videos by views, with rank changes since the previous collection day."""
    return timelines.compute_rank_changes(load_readings(spark, data_dir))


def trending_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for monthly cohorts of newly trending videos."""
    return timelines.compute_cohort_retention(load_readings(spark, data_dir))


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top three videos by user interaction, with their share of its total."""
    return channels.rank_top_videos(load_readings(spark, data_dir))


def top_channels_by_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most liked and most disliked channels, adjusting for low vote counts."""
    return channels.rank_channels_by_approval(load_readings(spark, data_dir))


def channel_rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views gained and distinct trending videos per channel in a 28-day rolling window."""
    return channels.compute_rolling_activity(load_readings(spark, data_dir), days=28)


def backfill_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three channels by total views as of each month end."""
    return channels.rank_channels_at_month_end(load_readings(spark, data_dir))


def rollup_renamed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel titles linked by shared videos and aggregate totals for each group."""
    return channels.group_renamed_channels(load_readings(spark, data_dir))


def category_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of monthly views, with its prior-month share."""
    shares = categories.compute_monthly_shares(load_readings(spark, data_dir))
    return with_category(shares, load_lookup(spark, data_dir))


def category_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table of overall, yearly and monthly category totals, with subtotals."""
    return categories.compute_period_totals(load_readings(spark, data_dir))


def top_channels_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three channels per category and year, with their share of its views."""
    top_channels = categories.rank_top_channels(load_readings(spark, data_dir))
    return with_category(top_channels, load_lookup(spark, data_dir))


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of views across channels for each category and year."""
    concentration = categories.compute_view_concentration(
        load_readings(spark, data_dir)
    )
    return with_category(concentration, load_lookup(spark, data_dir))


def disabled_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize videos with comments or ratings disabled, and their excluded views, by category."""
    summary = categories.summarize_flags(load_readings(spark, data_dir))
    return with_category(summary, load_lookup(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from publish date to first trending date by category."""
    days_to_trend = statistics.compute_days_to_trend(load_readings(spark, data_dir))
    return with_category(days_to_trend, load_lookup(spark, data_dir))


def video_category_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's rank, percentile and ratio to the median by views in its category."""
    return statistics.rank_videos_within_category(load_readings(spark, data_dir))


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize video performance by publish weekday and hour."""
    return statistics.summarize_by_publish_time(load_readings(spark, data_dir))


def counter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between views, likes, dislikes and comments within each category."""
    return statistics.compute_counter_correlations(load_readings(spark, data_dir))
