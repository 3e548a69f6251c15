"""Drop folder ingestion tests using CSV files on disk. All malformed content is synthetic."""

import hashlib
import os
import random

import pytest
from tests.compare import assert_same_rows
from trendmill.streaming.drain import DropFolderIngestor


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop é%").mkdir()
    return tmp_path / "drop é%"


def test_ingests_and_moves_each_delivered_file_exactly_once(
    spark, tmp_path, drop, interruptions, monkeypatch
):
    def write_input_file(name: str, text: str) -> tuple[int, str]:
        (drop / name).write_text(text)
        os.utime(drop / name, (1, 1))
        return len(text), hashlib.sha256(text.encode()).hexdigest()

    def interrupt_move(self, path: str, target: str) -> None:
        raise KeyboardInterrupt

    job = DropFolderIngestor(spark, str(drop), str(tmp_path / "out"))
    valid_file_info = write_input_file("videos_a.csv", "views\n1\n1\n")
    empty_file_info = write_input_file("videos_b.csv", "")
    lookup_file_info = write_input_file(
        "category_title.csv", "category_id,category\n,No id\ntoo few\n"
    )
    write_input_file("videos_a.csv.tmp", "stray")
    job.claim()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DropFolderIngestor, "_move", interrupt_move)
        interruptions.retry(job.run)
    write_input_file("videos_a.csv", "views\n1\n1\n")
    interruptions.retry(job.run)

    assert [file.name for file in drop.iterdir()] == ["videos_a.csv.tmp"]
    assert_same_rows(
        job.moved_files(),
        [
            ("videos_a.csv", 1, "finished", *valid_file_info, 2),
            ("videos_a.csv", 2, "finished", *valid_file_info, 2),
            ("videos_b.csv", 1, "finished", *empty_file_info, 0),
            ("category_title.csv", 1, "error", *lookup_file_info, 1),
        ],
    )
