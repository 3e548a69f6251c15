"""Test that streaming results are unaffected by batch boundaries, compaction and restarts."""

from functools import partialmethod

import pytest

from tests import made_up
from tests.compare import assert_same_rows, run_named_query
from tests.made_up import make_reading
from trendmill.plans.inputs import load_lookup
from trendmill.sinks.tables import KeyedTable
from trendmill.streaming import live

FEED = made_up.make_edge_case_tables()["trending_feed"]
BATCHES = [FEED[:300], FEED[300:550], FEED[550:]]


@pytest.fixture(autouse=True)
def compaction_after_every_batch(monkeypatch):
    monkeypatch.setattr(
        KeyedTable, "__init__", partialmethod(KeyedTable.__init__, max_batches=1)
    )


@pytest.fixture(scope="module")
def lookup(spark, awkward_dir):
    return load_lookup(spark, awkward_dir)


def test_clean_feed_drops_late_duplicates(
    spark, tmp_path, awkward_dir, lookup, deliver
):
    job = live.CleanFeed(spark, str(tmp_path / "job"), lookup)
    deliver(job.run, "trending_feed", BATCHES)
    assert_same_rows(
        job.read(), run_named_query("distinct_valid_readings", awkward_dir)
    )
    assert_same_rows(
        job.quarantine.read(), run_named_query("validate_feed", awkward_dir)
    )


def test_leaderboard_promotes_next_video_when_leader_drops_out(
    spark, tmp_path, lookup, deliver
):
    first_batch = [make_reading(f"v{n}", views=1000 * n) for n in range(1, 6)]
    first_batch += [
        make_reading(f"t{n}", views=1000 * n, category_id="10") for n in range(1, 5)
    ]
    second_batch = [
        make_reading("v5", "2023-01-06", views=None),
        make_reading("v4", "2023-01-06", views=9000, category_id="10"),
        make_reading("v1", "2023-01-01", views=99_000),
    ]
    duplicate = make_reading("again", category_id="2")
    job = live.CategoryLeaders(spark, str(tmp_path / "job"), lookup)
    deliver(
        job.run,
        "trending_feed",
        [[*first_batch, duplicate], [*second_batch, duplicate]],
    )
    leaderboard = [
        row.video_id for row in job.read().orderBy("category_id", "place").collect()
    ]
    assert leaderboard == ["v3", "v2", "v1", "v4", "t4", "t3", "again", "again"]
