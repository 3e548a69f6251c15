"""Test table maintenance with late, out-of-order and replayed batches and interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_same_rows, to_sorted_rows, run_named_query
from tests.made_up import make_reading
from trendmill.maintenance.deliveries import split_delivery_batches
from trendmill.maintenance.monthly_feed import MonthlyFeed
from trendmill.maintenance.monthly_rankings import MonthlyRankings
from trendmill.maintenance.observations import StoredObservations
from trendmill.maintenance.snapshot import StoredChannelTotals, StoredSnapshot
from trendmill.operators.readings import parse_readings
from trendmill.plans.inputs import load_readings
from trendmill.sources.tables import read_table


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    return load_readings(spark, awkward_dir)


@pytest.fixture(scope="module")
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "feed_updates")


@pytest.fixture(scope="module")
def newest_first(updates) -> list[tuple]:
    """Return labelled batches in reverse delivery order, followed by a replay of the newest."""
    older, newer = split_delivery_batches(updates, count=2)
    return [newer, older, newer]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def get_partition_months(files: set[Path]) -> set[str]:
    return {file.parts[-3].removeprefix("trending_month=") for file in files}


def test_deliveries_are_not_split_across_batches(updates):
    batches = [batch_df for batch_df, _ in split_delivery_batches(updates, count=3)]
    delivery_times = [
        {row.delivered_at for row in batch_df.collect()} for batch_df in batches
    ]
    assert sum(batch_df.count() for batch_df in batches) == updates.count()
    assert sum(map(len, delivery_times)) == len(set().union(*delivery_times))
    assert list(split_delivery_batches(updates.limit(0))) == []


def test_snapshot_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, awkward_dir, feed, newest_first, interruptions
):
    snapshot = StoredSnapshot(spark, str(tmp_path))
    for batch_df, label in newest_first:
        interruptions.retry(lambda: snapshot.update(batch_df, label))
    interruptions.retry(lambda: snapshot.load(feed))
    assert_same_rows(
        snapshot.read(), run_named_query("merge_latest_snapshot", awkward_dir)
    )


def test_growing_backlog_is_applied_exactly_once_when_rebatched(
    spark, tmp_path, awkward_dir, feed, updates, interruptions
):
    snapshot = StoredSnapshot(spark, str(tmp_path))
    interruptions.retry(lambda: snapshot.load(feed))
    # This batch is recorded but interrupted before the merge, and its label is never reused.
    for _ in range(2):
        with pytest.raises(InterruptedError):
            snapshot.update(updates.filter("update_id % 3 = 0"), "abandoned")
    for backlog_df, num_batches in (
        (updates.filter("update_id < 90"), 2),
        (updates, 2),
    ):
        for batch_df, label in split_delivery_batches(backlog_df, num_batches):
            interruptions.retry(lambda: snapshot.update(batch_df, label))
    assert_same_rows(
        snapshot.read(), run_named_query("merge_latest_snapshot", awkward_dir)
    )


def test_channel_total_is_null_after_only_video_with_views_moves(spark, tmp_path):
    totals = StoredChannelTotals(spark, str(tmp_path))
    initial = [
        make_reading("a"),
        make_reading("b", views=None),
        make_reading("c", channel_title="Sold"),
    ]
    moved = [
        make_reading(video, "2023-02-01", channel_title=None, views=7) for video in "ac"
    ]
    for label, rows in (("first", initial), ("moved", moved)):
        totals.merge(made_up.readings(spark, rows), label)
    totals_df = totals.read().select("channel_title", "total_videos", "total_views")
    assert_same_rows(totals_df, [("A channel", 1, None), (None, 2, 14)])


def test_observations_upsert_is_idempotent_and_quarantines_invalid_keys(
    spark, tmp_path, awkward_dir, feed, updates, newest_first, interruptions
):
    table = StoredObservations(spark, str(tmp_path))
    interruptions.retry(lambda: table.load(feed))
    for batch_df, label in [*newest_first, (updates, "everything again")]:
        interruptions.retry(lambda: table.update(batch_df, label))
    assert_same_rows(table.read(), run_named_query("upsert_observations", awkward_dir))
    has_valid_key = "video_id NOT IN ('', '#NAME?') AND trending_date IS NOT NULL"
    invalid_df = parse_readings(updates, ["update_id"]).filter(
        ~F.expr(has_valid_key).eqNullSafe(True)
    )
    assert_same_rows(
        table.quarantine.read().select("update_id"), invalid_df.select("update_id")
    )


def test_monthly_feed_appends_idempotently_to_affected_partitions(
    spark, tmp_path, awkward_dir, feed, updates
):
    table = MonthlyFeed(spark, str(tmp_path))
    table.load(feed)
    initial_files = list_data_files(tmp_path)
    table.update(updates.filter("trending_date = '24.01.03'"), "march")
    assert initial_files < list_data_files(tmp_path)
    assert get_partition_months(list_data_files(tmp_path) - initial_files) == {
        "2024-03"
    }
    for label in ("all", "all", "all again"):
        table.update(updates, label)
    assert_same_rows(
        table.summary(), run_named_query("append_monthly_partitions", awkward_dir)
    )


def test_rankings_are_recomputed_only_for_updated_months(
    spark, tmp_path, interruptions
):
    rankings = MonthlyRankings(spark, str(tmp_path))
    days = ("2023-01-05", "2023-02-05")
    feed = [
        make_reading(f"v{n}", day, views=n, ratings_disabled=True)
        for day in days
        for n in range(4)
    ]
    correction = [make_reading("v3", "2023-02-06", views=-1, ratings_disabled=True)]
    interruptions.retry(lambda: rankings.merge(made_up.readings(spark, feed), "feed"))
    initial_files = list_data_files(tmp_path)
    interruptions.retry(
        lambda: rankings.merge(made_up.readings(spark, correction), "correction")
    )
    assert get_partition_months(list_data_files(tmp_path) - initial_files) == {
        "2023-02"
    }
    changes = [row[-3:] for row in to_sorted_rows(rankings.restatement("correction"))]
    assert changes == [("v0", None, 3), ("v1", 3, 2), ("v2", 2, 1), ("v3", 1, None)]
    assert rankings.lists.read().count() == 6
