"""End-to-end CLI tests that invoke commands as a scheduler would."""

import time

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_same_rows, run_named_query
from tests.made_up import make_reading
from trendmill.cli import main
from trendmill.maintenance.snapshot import StoredSnapshot
from trendmill.reports.catalog import REPORTS
from trendmill.schemas import LOOKUP_FIELDS
from trendmill.sources.tables import table_path
from trendmill.streaming.topics import TopicLanding

TOP_ENTITY_SQL = "SELECT entity FROM report_entries WHERE report_id = 'top3UserInteraction' AND place = 1"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "category_title.csv").write_text(
        made_up.to_csv_text(made_up.LOOKUP, LOOKUP_FIELDS)
    )
    rows = [make_reading("early"), make_reading("unseen", views=1)]
    (folder / "videos_1.csv").write_text(made_up.to_csv_text(rows))
    return folder


def test_flow_publishes_new_edition_for_new_files(run, drop, tmp_path):
    flow_args = ("flow", "--drop-folder", drop, "--out", tmp_path)
    query_args = ("sql", "--store", tmp_path / "store", TOP_ENTITY_SQL)
    run(*flow_args)
    assert "early" in run(*query_args)
    (drop / "videos_2.csv").write_text(
        made_up.to_csv_text([make_reading("late", views=5000)])
    )
    run(*flow_args)
    assert "late" in run(*query_args)


def test_reports_are_written_once_and_published(run, awkward_dir, tmp_path):
    feed_path, lookup_path = (
        table_path(awkward_dir, name) for name in ("trending_feed", "category_titles")
    )
    reports_dir = tmp_path / "reports"
    store_dir = tmp_path / "store"
    insights_args = (
        "insights",
        "--feed",
        feed_path,
        "--lookup",
        lookup_path,
        "--out",
        reports_dir,
    )
    run(*insights_args)
    assert {path.name for path in reports_dir.iterdir()} == {
        report.folder for report in REPORTS
    }
    with pytest.raises(SystemExit, match="already holds"):
        run(*insights_args)
    run("publish", "--reports", reports_dir, "--store", store_dir, "--edition", "first")
    assert " 8|" in run(
        "sql", "--store", store_dir, "SELECT count(*) FROM report_documents"
    )


def test_drain_empties_drop_folder(run, drop, tmp_path):
    run("drain", "--drop-folder", drop, "--out", tmp_path / "out")
    assert (
        not list(drop.iterdir())
        and len(list(tmp_path.glob("out/finished/*/*.csv"))) == 2
    )


def test_live_table_ingests_from_drop_folder(run, drop, tmp_path):
    assert "early" in run(
        "live", "snapshot", "--drop-folder", drop, "--out", tmp_path / "job"
    )
    with pytest.raises(SystemExit, match="--lookup"):
        run("live", "clean-feed", "--drop-folder", drop, "--out", tmp_path / "other")


def test_land_writes_topics_in_requested_format(spark, run, awkward_dir, tmp_path):
    run("land", "--data-dir", awkward_dir, "--out", tmp_path, "--format", "orc")
    assert "first_offset" in run("compact", "--lake", tmp_path, "--format", "orc")
    lake = TopicLanding(spark, str(tmp_path), "orc")
    assert_same_rows(lake.read(), run_named_query("land_topic_records", awkward_dir))


def test_update_with_same_label_is_idempotent(spark, run, awkward_dir, tmp_path):
    update_args = ("update", "snapshot", "--out", tmp_path)
    run(*update_args, "--feed", table_path(awkward_dir, "trending_feed"))
    for _ in range(2):
        run(
            *update_args,
            "--updates",
            table_path(awkward_dir, "feed_updates"),
            "--label",
            "monday"
        )
    snapshot = StoredSnapshot(spark, str(tmp_path))
    assert_same_rows(
        snapshot.read(), run_named_query("merge_latest_snapshot", awkward_dir)
    )
