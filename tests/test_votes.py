"""Tests that topic assignment matches a full vote count without materializing every vote."""

import random
from collections import Counter

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from trendmill.models.topics import discover_topics
from trendmill.models.votes import assign_topics
from trendmill.sources.scratch import materialize


@pytest.mark.parametrize("depth", [2, 64])
def test_assigned_topics_match_brute_force_vote_count(spark, depth):
    rng = random.Random(17)
    topics, votes = range(-20, 20), []
    for tag in range(50):
        for topic in rng.sample(topics, rng.choice([0, 1, 2, 3, 10, 30])):
            vote = rng.choice([1, 1, 1, 2, 2, 3, 9])
            votes.append((tag, topic, vote, rng.randint(0, vote)))
    members = [
        (video, rng.sample(range(50), rng.randint(1, 6)), rng.choice(topics))
        for video in range(2000)
    ]
    expected = []
    for video, tags, current_topic in members:
        totals = Counter()
        for tag, topic, vote, own_vote in votes:
            totals[topic] += (tag in tags) * (
                own_vote if topic == current_topic else vote
            )
        best_topic = max(
            +totals, key=lambda topic: (totals[topic], topic), default=current_topic
        )
        expected.append((video, tags, best_topic))

    num_tag_uses = sum(len(tags) for _, tags, _ in members)
    members = spark.createDataFrame(
        members, "video_no long, tags array<long>, topic_id long"
    )
    votes = spark.createDataFrame(
        votes, "tag_no long, candidate long, vote long, own_vote long"
    )
    actual = assign_topics(
        materialize(members, "members"),
        materialize(votes, "votes"),
        num_tag_uses,
        depth,
    )
    assert_same_rows(actual, expected)


def test_popular_tag_does_not_fan_out_to_every_video_topic_pair(spark, shuffled_bytes):
    rows = [
        made_up.make_reading(
            str(video), tags=f"series{video // 3}" + "|popular" * (video < 3000)
        )
        for video in range(6000)
    ]
    videos = discover_topics(made_up.readings(spark, rows)).collect()
    assert shuffled_bytes() < 4 << 20
    assert len(videos) == len(rows)
    for row in videos:
        assert row.topic_tags.split("|")[0] == f"series{int(row.video_id) // 3}"
        assert row.topic_videos == 3


@pytest.mark.parametrize(
    "videos", [[], ["a", "b"]], ids=["no-videos", "no-shared-tags"]
)
def test_finds_no_topics_without_shared_tags(spark, videos):
    readings = made_up.readings(
        spark, [made_up.make_reading(video, tags=video) for video in videos]
    )
    expected = [(video, "1", None, None, None) for video in videos]
    assert_same_rows(discover_topics(readings), expected)
