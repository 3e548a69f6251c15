"""Tests for the JSON report documents and the store they are published to."""

import json
from pathlib import Path

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import make_reading
from trendmill.operators.lookup import prepare_lookup
from trendmill.reports import catalog
from trendmill.reports.job import run_insights, write_reports, read_report_entries
from trendmill.reports.store import ReportStore
from trendmill.sources.tables import table_path

FEED = [
    make_reading(
        "hit", views=9000, likes=300, title='Say "hi"\n🎈', ratings_disabled=True
    ),
    make_reading("hit", "2023-01-04", views=8000, likes=900),
    make_reading(
        "flop", views=None, category_id="7", title=None, ratings_disabled=True
    ),
]


@pytest.fixture(scope="module")
def lookup(spark):
    return prepare_lookup(made_up.make_df(spark, "category_titles", made_up.LOOKUP))


@pytest.fixture(scope="module")
def report_folder(spark, lookup, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("reports")
    write_reports(made_up.readings(spark, FEED), lookup, str(folder))
    return folder


def documents(folder: Path, report: catalog.Report) -> list[dict]:
    return [
        json.loads(file.read_text()) for file in (folder / report.folder).glob("*.json")
    ]


def write_report_file(folder: Path, name: str, text: str) -> None:
    (folder / name).mkdir(parents=True)
    (folder / name / "report.json").write_text(text)


def test_writes_eight_documents_with_22_sections(report_folder):
    assert sorted(path.name for path in report_folder.iterdir()) == sorted(
        report.folder for report in catalog.REPORTS
    )
    for report in catalog.REPORTS:
        (document,) = documents(report_folder, report)
        assert list(document) == [
            "id",
            "name",
            *(section.name for section in report.sections),
        ]
        assert (document["id"], document["name"]) == (report.id, report.name)
    assert sum(len(report.sections) for report in catalog.REPORTS) == 22


def test_entry_contains_rank_row_and_metric_and_omits_nulls(report_folder):
    (document,) = documents(report_folder, catalog.TOP_INTERACTION)
    first, second = document["user_interaction"]
    assert list(first.items()) == [
        ("category", "Sketches"),
        ("category_id", "1"),
        ("channel_title", "A channel"),
        ("comment_count", 10),
        ("comments_disabled", False),
        ("dislikes", 5),
        ("likes", 300),
        ("place", 1),
        ("publish_time", "2023-01-01T10:00:00.000Z"),
        ("ratings_disabled", True),
        ("tags", "[none]"),
        ("title", 'Say "hi"\n🎈'),
        ("trending_date", "2023-01-05"),
        ("user_interaction", 9315),
        ("video_id", "hit"),
        ("views", 9000),
    ]
    assert set(first) - set(second) == {
        "category",
        "title",
        "user_interaction",
        "views",
    }


def test_excluded_reading_does_not_fall_back_to_earlier_reading(report_folder):
    (document,) = documents(report_folder, catalog.TOP_VIDEOS)
    assert document["like_view_ratio"] == []


def test_existing_report_is_not_overwritten(spark, lookup, report_folder):
    before = documents(report_folder, catalog.TOP_CHANNELS)
    with pytest.raises(FileExistsError, match="top_3_channels"):
        write_reports(
            made_up.readings(spark, [make_reading()]), lookup, str(report_folder)
        )
    assert documents(report_folder, catalog.TOP_CHANNELS) == before


def test_large_tie_round_trips_as_one_document_across_tasks(
    spark, lookup, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "3m"})
    num_copies = 50_000
    tied_df = (
        made_up.readings(spark, [make_reading()])
        .join(spark.range(num_copies))
        .drop("id")
    )
    other_df = made_up.readings(
        spark, [make_reading(id_, category_id=id_) for id_ in ("0", "2")]
    )
    write_reports(tied_df.union(other_df), lookup, str(tmp_path))

    section_sizes = {}
    for report in catalog.REPORTS:
        (document,) = documents(tmp_path, report)
        section_sizes |= {
            (report.id, section.name): len(document[section.name])
            for section in report.sections
        }
        if report is catalog.CATEGORY_YEARLY:
            assert [e["category_id"] for e in document["likes"]] == [
                "0",
                *"1" * num_copies,
                "2",
            ]
    entry_counts = (
        read_report_entries(spark, str(tmp_path))
        .groupBy("report_id", "section")
        .count()
    )
    assert_same_rows(
        entry_counts, [(*key, size) for key, size in section_sizes.items()]
    )


def test_insights_job_logs_input_row_counts(spark, tmp_path, caplog):
    data_dir = made_up.write_data_folder(
        tmp_path, trending_feed=FEED, category_titles=made_up.LOOKUP
    )
    paths = (
        table_path(data_dir, table) for table in ("trending_feed", "category_titles")
    )
    with caplog.at_level("INFO", "trendmill"):
        run_insights(spark, *paths, str(tmp_path / "reports"))
    assert {"category lookup: 5 rows", "feed: 3 rows"} <= set(caplog.messages)


def test_publish_replaces_whole_documents_by_id(
    spark, report_folder, tmp_path, interruptions
):
    store = ReportStore(spark, str(tmp_path / "store"))
    interruptions.retry(lambda: store.publish(str(report_folder), "first"))
    summary = store.entries().drop("entry", "text")
    assert_same_rows(summary, read_report_entries(spark, str(report_folder)))

    updated_document = {
        "id": "top3Channels",
        "total_views": [{"place": 1, "channel_title": "New"}],
    }
    write_report_file(
        tmp_path / "second", "channels", json.dumps(updated_document, indent=2)
    )
    write_report_file(tmp_path / "second", "nameless", '{"name": "No id", "views": []}')
    write_report_file(
        tmp_path / "second", "broken", '{"id": "top3Videos", "name": "Cut'
    )
    for _ in range(2):
        interruptions.retry(lambda: store.publish(str(tmp_path / "second"), "second"))

    channels_query = (
        "SELECT section, entity FROM report_entries WHERE report_id = 'top3Channels'"
    )
    assert store.sql(channels_query).collect() == [("total_views", "New")]
    assert store.sql("SELECT count(*), count(name) FROM report_documents").first() == (
        8,
        7,
    )
    assert store.rejected.read().count() == 2


def test_store_keeps_one_complete_document_per_id(spark, report_folder, tmp_path):
    entry = {"place": 1, "channel_title": "Last", "mood": {"unknown": [1]}}
    last_document = {
        "id": "top3Channels",
        "note": "[draft]",
        "total_views": [entry],
        "likes_ratio": [],
    }
    (report_file,) = (report_folder / catalog.TOP_CHANNELS.folder).glob("*.json")
    write_report_file(tmp_path / "in", "a", report_file.read_text())
    write_report_file(tmp_path / "in", "b", json.dumps(last_document))
    # These two files are intentionally malformed.
    write_report_file(
        tmp_path / "in", "c", report_file.read_text().replace('"place":', '"place"', 1)
    )
    write_report_file(tmp_path / "in", "d", '{"id": "one"}\n{"id": "two"}')
    store = ReportStore(spark, str(tmp_path / "store"))
    store.publish(str(tmp_path / "in"), "first")

    sections = ["total_views", "likes_ratio"]
    assert store.headers().collect() == [
        ("top3Channels", None, sections, {"note": "[draft]"})
    ]
    assert [json.loads(row.text) for row in store.entries().collect()] == [entry]
    reject_reasons = {
        Path(row.file).parent.name: row.problem
        for row in store.rejected.read().collect()
    }
    assert reject_reasons == {
        "a": "repeated id",
        "c": "not a JSON object",
        "d": "not a JSON object",
    }


def _in_month(date_text: str | None, year_dot_month: str) -> bool:
    return bool(date_text) and date_text[:3] + date_text[6:] == year_dot_month
