"""Incremental jobs: load a table from the feed, then apply late-arriving updates in batches."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.maintenance.deliveries import (
    split_delivery_batches,
    preview_update_effects,
)
from trendmill.maintenance.monthly_feed import MonthlyFeed
from trendmill.maintenance.monthly_rankings import MonthlyRankings
from trendmill.maintenance.observations import StoredObservations
from trendmill.maintenance.snapshot import (
    StoredChannelTotals,
    StoredSnapshot,
    compare_totals,
)
from trendmill.plans.inputs import load_readings
from trendmill.sources.scratch import scratch_path
from trendmill.sources.tables import read_table


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the late updates, counting those that would replace, add or not affect snapshot rows."""
    updates = read_table(spark, data_dir, "feed_updates")
    return preview_update_effects(updates, load_readings(spark, data_dir))


def merge_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the overall snapshot and merge the late updates into it in two batches."""
    snapshot = StoredSnapshot(spark, scratch_path(spark, "snapshot"))
    snapshot.load(load_readings(spark, data_dir))
    for updates, label in split_delivery_batches(
        read_table(spark, data_dir, "feed_updates"), count=2
    ):
        snapshot.update(updates, label)
    return snapshot.read()


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one reading per video and day, then upsert the last delivered update for each key."""
    table = StoredObservations(spark, scratch_path(spark, "observations"))
    table.load(load_readings(spark, data_dir))
    table.update(read_table(spark, data_dir, "feed_updates"), "updates")
    return table.read()


def append_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the typed feed by month, append the late updates, and summarize each partition."""
    table = MonthlyFeed(spark, scratch_path(spark, "monthly-feed"))
    table.load(load_readings(spark, data_dir))
    table.update(read_table(spark, data_dir, "feed_updates"), "updates")
    return table.summary()


def refresh_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the channel totals, apply the late updates, and report which channels changed."""
    totals = StoredChannelTotals(spark, scratch_path(spark, "channel-totals"))
    totals.load(load_readings(spark, data_dir))
    previous_totals = totals.read()
    totals.update(read_table(spark, data_dir, "feed_updates"), "updates")
    return compare_totals(previous_totals, totals.read())


def restate_monthly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly category rankings and return the ranks changed by the late updates."""
    rankings = MonthlyRankings(spark, scratch_path(spark, "monthly-rankings"))
    rankings.load(load_readings(spark, data_dir))
    rankings.update(read_table(spark, data_dir, "feed_updates"), "updates")
    return rankings.restatement("updates")
