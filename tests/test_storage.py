"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_same_rows
from trendmill.concurrency import run_concurrently
from trendmill.session import with_defaults
from trendmill.sinks.tables import AppendTable, KeyedTable, PartitionTable
from trendmill.sources import scratch
from trendmill.sources.files import Location
from trendmill.sources.tables import FORMATS, read_feed, stream_table

SCHEMA = "key string, amount long"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = AppendTable(
        spark, str(tmp_path / "odd [name]"), SCHEMA, partition_by=["key"]
    )
    assert table.read().collect() == []
    for label in ("first", "first", "second, with/odd signs"):
        table.append(rows(("a", 1), (None, 2)), label)
    table.append(rows(), "empty")
    assert table.version() == 3
    assert_same_rows(table.read(), [("a", 1), (None, 2)] * 2)
    assert table.written_by("empty").collect() == []


def test_only_new_commits_are_listed(spark, tmp_path, rows, monkeypatch):
    for version in range(500):
        (tmp_path / f"_commits/{version:08d}").mkdir(parents=True)
        (
            tmp_path / f"_commits/{version:08d}/{version:08d}-0,delta,label{version}"
        ).touch()
    reader = AppendTable(spark, str(tmp_path), SCHEMA)
    assert reader.version() == 500
    AppendTable(spark, str(tmp_path), SCHEMA).append(rows(("a", 1)), "by another")

    listed, matches = [], Location.matches
    monkeypatch.setattr(
        Location, "matches", lambda loc: listed.extend(matches(loc)) or matches(loc)
    )
    assert (
        reader.has("by another") and reader.has("label7") and not reader.has("label500")
    )
    assert len(listed) == 1


def test_interrupted_write_is_not_visible_to_readers(
    spark, tmp_path, rows, interruptions
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    interruptions.retry(lambda: table.upsert(rows(("a", 1)), "first"))
    with pytest.raises(InterruptedError):
        table.upsert(rows(("a", 2)), "second")
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(("a", 2)), "second")
    assert_same_rows(table.read(), [("a", 2)])


def test_replace_keeps_previous_versions_readable(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)), "first")
    previous_df = table.read()
    table.replace(rows(("b", 2)), "second")
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(table.read(before="second"), [("a", 1)])
    assert_same_rows(previous_df, [("a", 1)])


@pytest.mark.parametrize("max_batches", [16, 2], ids=["in-layers", "compacted"])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, rows, max_batches
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_batches=max_batches)
    table.upsert(rows(("a", 1), ("a", 1), ("b", 2), (None, 3), ("gone", 4)), "first")
    table.upsert(rows(("a", 5), (None, 6), (None, 7)), "second")
    table.upsert(
        rows(("gone", 0), ("new", None)), "third", delete_where=F.col("amount") == 0
    )
    table.upsert(rows(("a", 8)), "fourth")
    table.upsert(rows(("b", 99)), "first")
    assert_same_rows(
        table.read(), [("a", 8), ("b", 2), (None, 6), (None, 7), ("new", None)]
    )


@pytest.mark.parametrize("max_batches", [16, 1], ids=["in-layers", "compacted"])
def test_higher_sequence_replaces_and_equal_sequence_appends(
    spark, tmp_path, rows, max_batches
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], (), max_batches, sequence_by="amount"
    )
    batches = {
        "first": rows(("a", 5), ("b", 5), ("c", 5), (None, 5)),
        "second": rows(("a", 4), ("b", 5), ("c", 6)),
        "third": rows(("b", 7), ("c", 7), (None, 5)),
    }
    for label, batch in batches.items():
        table.upsert(table.unless_outdated(batch), label)
    assert_same_rows(table.read(), [("a", 5), ("b", 7), ("c", 7), (None, 5), (None, 5)])
    assert_same_rows(table.replaced_by("third"), [("b", 5), ("b", 5), ("c", 6)])


def test_small_upserts_are_compacted_without_rewriting_table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_batches=2)
    initial_rows = [(str(i), i) for i in range(40)]
    table.upsert(rows(*initial_rows), "first")
    table.upsert(rows(("0", 0), ("1", -1)), "second", delete_where=F.col("amount") == 0)
    table.upsert(rows(("1", -2)), "third")
    table.upsert(rows(("new", 1)), "fourth")
    assert_same_rows(table.written_by(table.last_label()), [("1", -2), ("new", 1)])
    assert_same_rows(table.read(), [("1", -2), *initial_rows[2:], ("new", 1)])


def test_replaced_partitions_are_not_scanned(spark, tmp_path, rows):
    table = PartitionTable(
        spark, str(tmp_path / "odd [name]"), SCHEMA, partition_by=["key"]
    )
    table.replace_partitions(rows(("a", 1), ("b/c", 2), (None, 3)), "first")
    table.replace_partitions(rows(("b/c", 4), ("b/c", 5), (None, 6)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b/c", 4), ("b/c", 5), (None, 6)])
    assert_same_rows(table.read(before="second"), [("a", 1), ("b/c", 2), (None, 3)])
    assert len(table.read().inputFiles()) == 3


def test_accumulate_applies_each_batch_once(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.accumulate(rows(("a", 1), (None, 2), ("b", 3)), "first")
    for _ in range(2):
        table.accumulate(rows(("a", 10), (None, 20)), "second")
    assert_same_rows(table.read(), [("a", 11), (None, 22), ("b", 3)])


@pytest.mark.parametrize("file_format", FORMATS)
def test_read_feed_supports_glob_patterns_in_all_formats(spark, tmp_path, file_format):
    feed = made_up.make_df(
        spark, "trending_feed", made_up.make_edge_case_readings(20, seed=5)
    )
    for folder in ("videos/0", "videos/1", "other/0"):
        feed.drop("description").write.format(FORMATS[file_format]).save(
            f"{tmp_path}/{folder}"
        )
    matched_df = read_feed(spark, f"{tmp_path}/videos*/*/part-*", file_format)
    assert_same_rows(matched_df, feed.union(feed))


def collect_batch_sizes(stream, checkpoint: Path) -> list[int]:
    counts = []
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: counts.append(batch.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint)
    ).awaitTermination()
    return counts


def test_single_file_table_can_be_streamed(spark, sample_data, tmp_path):
    stream = stream_table(spark, str(sample_data / "sf0.001"), "category_titles")
    assert collect_batch_sizes(stream, tmp_path) == [32]


@pytest.mark.parametrize("files, sizes", [(None, [1, 1, 1]), (2, [2, 1]), (9, [3])])
def test_backlog_is_fully_processed_in_bounded_batches(
    spark, tmp_path, monkeypatch, files, sizes
):
    monkeypatch.setattr("trendmill.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for _ in range(3):
        made_up.append_parquet_file(tmp_path, "trending_feed", [made_up.make_reading()])
    stream = stream_table(spark, str(tmp_path), "trending_feed", files_per_batch=files)
    assert collect_batch_sizes(stream, tmp_path / "checkpoint") == sizes


def test_materialize_writes_to_configured_shared_folder(spark, rows):
    shared_dir = Path(scratch.shared_folder(spark).removeprefix("file:"))
    df = scratch.materialize(rows(("a", 1)), "example")
    assert all(
        shared_dir in Path(f.removeprefix("file://")).parents for f in df.inputFiles()
    )
    assert_same_rows(df, [("a", 1)])


def test_scratch_scope_cleans_up_only_its_own_files(spark, rows):
    def write_file() -> Path:
        return Path(
            scratch.materialize(rows(("a", 1)), "example").inputFiles()[0].split(":")[1]
        )

    existing_file = write_file()
    with scratch.scratch_scope(spark):
        scoped_files = [write_file(), *run_concurrently(spark, write_file)]
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and write_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with with_defaults(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_steps_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
