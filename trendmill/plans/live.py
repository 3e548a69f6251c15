"""Streaming jobs: stream the feed or topics into a live table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.plans.inputs import load_lookup
from trendmill.sources.scratch import scratch_path
from trendmill.sources.tables import stream_table
from trendmill.streaming import live
from trendmill.streaming.topics import IngestMonitor


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate the feed stream, enriching it with category titles."""
    job = live.CleanFeed(
        spark, scratch_path(spark, "clean-feed"), load_lookup(spark, data_dir)
    )
    job.run(stream_table(spark, data_dir, "trending_feed"))
    return job.read()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a snapshot of the latest readings for each video, including ties."""
    job = live.LiveSnapshot(spark, scratch_path(spark, "live-snapshot"))
    job.run(stream_table(spark, data_dir, "trending_feed"))
    return job.read()


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update channel totals incrementally, retracting each video's superseded counters."""
    job = live.LiveChannelTotals(spark, scratch_path(spark, "live-channel-totals"))
    job.run(stream_table(spark, data_dir, "trending_feed"))
    return job.read()


def stream_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each category's top three videos by user interaction."""
    job = live.CategoryLeaders(
        spark, scratch_path(spark, "leaders"), load_lookup(spark, data_dir)
    )
    job.run(stream_table(spark, data_dir, "trending_feed"))
    return job.read()


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track reading count, distinct videos and peak views per category in 7-day sliding windows."""
    job = live.CategoryWindows(spark, scratch_path(spark, "category-windows"), days=7)
    job.run(stream_table(spark, data_dir, "trending_feed"))
    return job.read()


def stream_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per video when it first reaches the comment or like threshold."""
    job = live.EngagementAlerts(spark, scratch_path(spark, "alerts"))
    job.run(stream_table(spark, data_dir, "trending_feed"))
    return job.read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily topic volume, redeliveries, malformed payloads and late-arriving readings."""
    job = IngestMonitor(spark, scratch_path(spark, "ingest-monitor"))
    job.run(stream_table(spark, data_dir, "topic_records"))
    return job.read()
