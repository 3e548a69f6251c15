import pytest

from tests import made_up
from tests.made_up import make_reading
from trendmill.functions.metrics import (
    wilson_lower_bound,
    engagement_metrics,
    like_dislike_ratio,
)
from trendmill.operators.readings import engaged_readings

INT32_MAX = 2**31 - 1


def evaluate_metric(spark, metric: str, *rows: dict) -> list:
    metric_df = made_up.readings(spark, list(rows)).select(engagement_metrics()[metric])
    return [value for (value,) in metric_df.collect()]


@pytest.mark.parametrize(
    "likes, dislikes, ratio",
    [
        (149_365_070, 5_183_980, 0.9329147477774855),
        (67_038_949, 6_720_980, 0.8177606570093092),
        (2_980_438, 765_576, 0.5912583348593999),
    ],
)
def test_like_ratio_uses_single_precision_numerator(spark, likes, dislikes, ratio):
    totals_df = spark.createDataFrame([(likes, dislikes)], "likes long, dislikes long")
    assert totals_df.select(like_dislike_ratio()).first()[0] == ratio


def test_like_ratio_is_zero_when_vote_total_is_null_or_non_positive(spark):
    votes = [
        (0, 0),
        (None, 3),
        (3, "n/a"),
        (-5, 2),
        (0, 3),
        (3, 0),
        (INT32_MAX, INT32_MAX),
    ]
    rows = [make_reading(likes=likes, dislikes=dislikes) for likes, dislikes in votes]
    assert evaluate_metric(spark, "like_dislike_ratio", *rows) == [0, 0, 0, 0, -1, 1, 0]


def test_wilson_lower_bound_penalizes_small_samples(spark):
    counts = [(1, 0), (81, 182), (990, 10), (0, 5), (0, 0)]
    votes_df = spark.createDataFrame(counts, "up int, down int")
    bounds = [
        bound
        for (bound,) in votes_df.select(wilson_lower_bound("up", "down")).collect()
    ]
    assert bounds == pytest.approx([0.2065, 0.2553, 0.9817, 0, None], abs=1e-4)


def test_user_interaction_avoids_overflow_and_propagates_nulls(spark):
    max_row = make_reading(
        views=INT32_MAX, likes=INT32_MAX, dislikes=INT32_MAX, comment_count=INT32_MAX
    )
    assert evaluate_metric(
        spark, "user_interaction", max_row, make_reading(likes=None)
    ) == [4 * INT32_MAX, None]


def test_comment_view_ratio(spark):
    rows = [
        make_reading(views=1_097_258, comment_count=103_300),
        make_reading(views=1, comment_count=2**24 + 1),
        make_reading(views=0),
    ]
    assert evaluate_metric(spark, "comment_view_ratio", *rows) == [
        0.09414376564126213,
        2**24,
        None,
    ]


def test_avg_daily_views_uses_utc_calendar_days(spark):
    publish_time = "2023-01-01T23:59:59.999Z"
    days = ["2023-01-10", "2023-01-01", "2022-12-31"]
    rows = [
        make_reading(day=day, views=102_012_605, publish_time=publish_time)
        for day in days
    ]
    assert evaluate_metric(spark, "avg_daily_views", *rows) == [
        11334733.888888888,
        None,
        -102_012_605,
    ]


def test_engagement_filter_includes_threshold_and_excludes_disabled(spark):
    rows = [
        make_reading("on", views=1000, comment_count=5, likes=40),
        make_reading("under", views=1000, comment_count=4, likes=39),
        make_reading(
            "switched off", comments_disabled=True, ratings_disabled="unknown"
        ),
        make_reading("unseen", views=0),
    ]
    engaged_df = engaged_readings(made_up.readings(spark, rows))
    actual = engaged_df.select("video_id", "criterion", "ratio").collect()
    assert actual == [("on", "comments", 0.005), ("on", "likes", 0.04)]
