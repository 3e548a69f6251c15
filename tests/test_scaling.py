"""Tests for the query plan properties that jobs rely on with large or skewed data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_same_rows, physical_plan
from trendmill.maintenance.observations import StoredObservations
from trendmill.maintenance.snapshot import StoredSnapshot
from trendmill.operators.joins import bloom_filter_rows
from trendmill.operators.observations import last_observations, observations
from trendmill.operators.ranking import prefilter_top_candidates, top_ranked
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_readings
from trendmill.plans import feed
from trendmill.plans.inputs import load_readings
from trendmill.sinks.tables import KeyedTable
from trendmill.sources.scratch import materialize

NUM_ROWS = 90_000


@pytest.fixture
def as_if_huge(settings):
    """Simulate large data by disabling auto-broadcast and lowering AQE partition thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return readings where a third share one video-day key and tie for the most views."""
    df = spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS video_id",
        "DATE '2023-01-05' AS trending_date",
        "'1' AS category_id",
        f"int(if(id % 3 = 0, {NUM_ROWS}, id)) AS views",
        "sha2(string(id), 512) AS title",
    )
    return materialize(df, "skewed")


def largest_task_share(df) -> float:
    """Return the row count of the largest output partition as a fraction of ``NUM_ROWS``."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / NUM_ROWS


def test_hot_key_is_distributed_across_tasks(skewed, as_if_huge):
    assert largest_task_share(latest_readings(skewed)) < 0.12


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(skewed):
    df = skewed.withColumn("video_id", F.nullif("video_id", F.lit("hot")))
    predicate = "video_id IS NULL OR views < 3000"
    filtered_df = bloom_filter_rows(df, df.filter(predicate), VIDEO_DAY_KEY)
    assert filtered_df.filter(predicate).count() == NUM_ROWS / 3 + 2000
    assert filtered_df.count() < NUM_ROWS / 3 + 2010


def test_small_batch_prunes_stored_rows_with_broadcast_semi_join(
    spark, skewed, tmp_path
):
    snapshot = StoredSnapshot(spark, str(tmp_path), skewed.columns)
    snapshot.load(skewed)
    batch = materialize(skewed.filter("video_id = '7'").select(*VIDEO_DAY_KEY), "batch")
    current_df = snapshot.table.unless_outdated(batch)
    assert len(current_df.collect()) == 1
    plan_above_scan = physical_plan(current_df).split(str(tmp_path)[:30])[0]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.split("Exchange")[-1]
    )


def test_merge_does_not_rewrite_hot_key_rows(spark, skewed, tmp_path):
    snapshot = StoredSnapshot(spark, str(tmp_path), skewed.columns)
    snapshot.load(skewed)
    snapshot.merge(skewed.filter("video_id = 'hot'").limit(1), "one more")
    assert snapshot.table.written_by("one more").count() == 1
    assert snapshot.read().count() == NUM_ROWS + 1


def test_large_tie_is_distributed_across_tasks_without_dropping_rows(
    skewed, as_if_huge
):
    top_df = top_ranked(skewed, ["views"], ["category_id"])
    assert largest_task_share(top_df) < 0.12
    assert top_df.count() == NUM_ROWS / 3


def test_prefilter_keeps_few_distinct_candidates(skewed):
    assert (
        3
        <= prefilter_top_candidates(skewed, "views", ["category_id"])
        .select("views")
        .distinct()
        .count()
        < 30
    )


@pytest.mark.parametrize("marks", [{}, {"latest": "overall"}], ids=["plain", "marked"])
def test_snapshot_join_cannot_broadcast_feed(spark, awkward_dir, marks):
    plan = physical_plan(
        latest_readings(load_readings(spark, awkward_dir), "year", marks)
    )
    assert re.findall(r"Join .*, (Inner|LeftOuter)", plan) == ["LeftOuter"]


def test_tied_rows_cannot_be_broadcast_regardless_of_compressed_size(skewed):
    plan = physical_plan(top_ranked(skewed, ["views"], ["category_id"]))
    assert re.findall(r"Join .*, (Inner|LeftOuter)", plan) == ["LeftOuter"]


def test_scans_prune_unused_columns(spark, awkward_dir):
    plan = physical_plan(feed.rollup_channel(spark, awkward_dir))
    scans = [
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"parquet \[(.*?)\]", plan)
    ]
    assert sorted(scans) == [
        "video_id,trending_date",
        "video_id,trending_date,channel_title,views,likes,dislikes,comment_count",
    ]


@pytest.mark.parametrize("choose", [observations, last_observations])
def test_readings_are_pruned_before_shuffle(spark, awkward_dir, choose):
    plan = physical_plan(choose(load_readings(spark, awkward_dir), ["likes"]))
    pre_shuffle_plan = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "PushedFilters: [IsNotNull(video_id)" in pre_shuffle_plan
    assert "title" not in plan


def test_observation_load_update_and_read_shuffle_little_text_data(
    spark, tmp_path, as_if_huge, shuffled_bytes
):
    rng = random.Random(5)
    rows = [
        made_up.make_reading(str(video), title=rng.randbytes(1000).hex())
        for video in range(2000)
    ]
    duplicates = [rows[0], made_up.make_reading("1", title="more views", views=2000)]
    invalid_rows = [
        made_up.make_reading("#NAME?"),
        made_up.make_reading("undated", None),
    ]
    folder = made_up.write_data_folder(
        tmp_path, trending_feed=rows + duplicates + invalid_rows
    )
    late_rows = [made_up.make_reading(video, title="late") for video in ("2", "new")]
    updates = made_up.make_df(spark, "trending_feed", late_rows).withColumns(
        {
            "update_id": F.xxhash64("video_id"),
            "delivered_at": F.timestamp_seconds(F.lit(0)),
        }
    )

    table = StoredObservations(spark, str(tmp_path / "table"))
    table.load(load_readings(spark, folder))
    table.update(updates, "late")
    actual = table.read().select("video_id", "title", "outcome").toArrow()
    assert shuffled_bytes() < sum(len(row["title"]) for row in rows) / 10

    expected = {row["video_id"]: (row["title"], "kept") for row in rows + duplicates}
    expected |= {"2": ("late", "updated"), "new": ("late", "inserted")}
    assert_same_rows(actual, [(video, *row) for video, row in expected.items()])


def test_large_keyed_table_upsert_handles_null_duplicate_and_deleted_keys(
    spark, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path), "key string, amount long", ["key"])
    batches = {
        "first": [("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3), ("gone", 4)],
        "second": [("a", 5), (None, 6), (None, 7)],
        "third": [("a", 8), ("gone", 0)],
    }
    for label, rows in batches.items():
        table.upsert(
            spark.createDataFrame(rows, table.schema), label, F.col("amount") == 0
        )
    assert_same_rows(table.read(), [("a", 8), ("b", 2), ("b", 2), (None, 6), (None, 7)])
