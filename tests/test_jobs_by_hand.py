"""Test jobs on small synthetic inputs against hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import LOOKUP, START, make_topic_record
from trendmill.plans.registry import all_jobs

JAN, FEB = (
    {day: date(2023, month, day) for day in range(1, n)}
    for month, n in ((1, 32), (2, 29))
)
CHANNEL = "A channel"
TITLE = "A title"
HUGE = 2_147_483_000


class JobTestCase(NamedTuple):
    """Input ``rows`` of one ``table``, and the ``expected`` values of some or all ``columns``."""

    rows: list[dict]
    expected: list[tuple]
    columns: str = "*"
    table: str = "trending_feed"
    where: str = "true"


def seen(
    video: str | None, day: date | None = JAN[5], views: object = 1000, **fields
) -> dict:
    return made_up.make_reading(video, day and day.isoformat(), views=views, **fields)


def make_daily_readings(video: str, *views: int) -> list[dict]:
    return [seen(video, JAN[day], count) for day, count in enumerate(views, 1)]


# 1 February has no valid readings, and "a" is not trending on 3 February.
TIMELINE_READINGS = [
    *(seen("a", JAN[30], views) for views in (100, 90)),
    seen("a", JAN[31], 300, title="B"),
    seen("#NAME?", FEB[1], 9),
    seen("a", FEB[2], 200, likes=None),
    seen("b", FEB[3], None),
    seen("a", FEB[4], 300, channel_title="Z"),
    seen("b", FEB[4], 300),
    seen("c", FEB[4], 500),
]
YEAR_BOUNDARY_READINGS = [
    seen("a", date(2022, 12, 30), 100),
    seen("a", date(2022, 12, 31), 300),
    seen("b", date(2022, 12, 31), 100, category_id="7"),
    seen("a", JAN[2], 400),
    seen("b", FEB[1], None, category_id="7"),
]
MULTI_CHANNEL_READINGS = [
    seen(video, views=views, channel_title=video[0].upper())
    for video, views in dict(p1=300, p2=100, q=250, r=150, s=150, t=50, u=None).items()
]
TAGGED_READINGS = [
    seen("1", JAN[4], tags="old"),
    seen("1", tags='x|"Y"| y |'),
    seen("2", tags="y|x|z", channel_title="Z"),
    seen("3", views=None, tags="x|y"),
    seen("4", tags="z"),
    seen("5", tags="[none]"),
]
# Each iteration updates the score of "z" as z -> 0.2625 - 0.2125 z; "x" and "y" split the rest.
Z_LIMIT = 0.2625 / 1.2125
Z_SCORE = Z_LIMIT + (1 / 3 - Z_LIMIT) * 0.2125**10

CASES = {
    "daily_gains": JobTestCase(
        TIMELINE_READINGS,
        [
            *(
                (video, day, *[None] * 6)
                for video, day in zip("abc", (JAN[30], FEB[3], FEB[4]))
            ),
            ("a", JAN[31], JAN[30], 200, 0, 0, 0, 200.0),
            ("a", FEB[2], JAN[31], -100, None, 0, 0, -50.0),
            ("a", FEB[4], FEB[2], 100, None, 0, 0, 50.0),
            ("b", FEB[4], FEB[3], None, 0, 0, 0, None),
        ],
    ),
    "trending_runs": JobTestCase(
        TIMELINE_READINGS,
        [
            ("a", 1, JAN[30], FEB[2], 3, 100, 200, None),
            ("a", 2, FEB[4], FEB[4], 1, 300, 300, 2),
            ("b", 1, FEB[3], FEB[4], 2, None, 300, None),
            ("c", 1, FEB[4], FEB[4], 1, 500, 500, None),
        ],
    ),
    "video_lifecycle": JobTestCase(
        TIMELINE_READINGS,
        [
            ("a", "Z", "1", JAN[30], FEB[4], 4, 100, 300, 300, JAN[31], 29),
            ("b", CHANNEL, "1", FEB[3], FEB[4], 2, None, 300, 300, FEB[4], 33),
            ("c", CHANNEL, "1", FEB[4], FEB[4], 1, 500, 500, 500, FEB[4], 34),
        ],
    ),
    "video_attribute_history": JobTestCase(
        TIMELINE_READINGS,
        [
            ("a", 1, JAN[30], JAN[31], TITLE, CHANNEL, 1),
            ("a", 2, JAN[31], FEB[2], "B", CHANNEL, 1),
            ("a", 3, FEB[2], FEB[4], TITLE, CHANNEL, 1),
            ("a", 4, FEB[4], None, TITLE, "Z", 1),
            ("b", 1, FEB[3], None, TITLE, CHANNEL, 2),
            ("c", 1, FEB[4], None, TITLE, CHANNEL, 1),
        ],
        "video_id, version_no, valid_from, valid_to, title, channel_title, days_listed",
    ),
    "daily_chart_moves": JobTestCase(
        TIMELINE_READINGS,
        [
            (JAN[30], "a", 100, 1, None, None, "new"),
            (JAN[31], "a", 300, 1, 1, 0, "stayed"),
            (FEB[2], "a", 200, 1, 1, 0, "stayed"),
            (FEB[3], "b", None, 1, None, None, "new"),
            (FEB[4], "c", 500, 1, None, None, "new"),
            (FEB[4], "a", 300, 2, None, None, "returned"),
            (FEB[4], "b", 300, 2, 1, -1, "stayed"),
        ],
    ),
    "trending_retention": JobTestCase(
        TIMELINE_READINGS,
        [
            *(("2023-01", offset, 1, 1, 1.0) for offset in (0, 1, 3, 5)),
            ("2023-02", 0, 2, 2, 1.0),
            ("2023-02", 1, 1, 2, 0.5),
        ],
    ),
    "publish_slot_performance": JobTestCase(
        [
            *TIMELINE_READINGS,
            seen("d", views=None, publish_time="2023-01-02T23:59:59.000Z"),
        ],
        [(7, 10, 3, 1100 / 3, 300.0, 7 / 3), (1, 23, 1, None, None, 1.0)],
    ),
    "channel_rolling_views": JobTestCase(
        [
            *make_daily_readings("a", 100, 150),
            *make_daily_readings("b", 10),
            seen("a", JAN[29], 160),
            seen("a", JAN[30], 140),
        ],
        [
            (CHANNEL, JAN[1], 2, 0, 0, 2),
            (CHANNEL, JAN[2], 1, 50, 50, 2),
            (CHANNEL, JAN[29], 1, 10, 60, 1),
            (CHANNEL, JAN[30], 1, -20, -10, 1),
        ],
    ),
    "backfill_top_channels": JobTestCase(
        [
            seen("a", views=100, channel_title="X"),
            seen("b", views=100, channel_title=None),
            seen("c", views=None, channel_title="W"),
            seen("d", views=None, channel_title="Y"),
            seen("a", date(2023, 3, 1), 500, channel_title="Y"),
        ],
        [
            *((month_end, 1, None, 1, 100) for month_end in (JAN[31], FEB[28])),
            *((month_end, 2, "X", 1, 100) for month_end in (JAN[31], FEB[28])),
            *(
                (month_end, 3, "W", 1, None)
                for month_end in (JAN[31], FEB[28], date(2023, 3, 31))
            ),
            (date(2023, 3, 31), 1, "Y", 2, 500),
            (date(2023, 3, 31), 2, None, 1, 100),
        ],
    ),
    "rollup_renamed_channels": JobTestCase(
        [
            seen(video, JAN[day], 10 * day, channel_title=title)
            for video, titles in (("1", "BC"), ("2", ["C", "A", ""]), ("3", "b"))
            for day, title in enumerate(titles, 1)
        ],
        [*((title, "A", 3, 2, 40) for title in "ABC"), ("b", "b", 1, 1, 10)],
    ),
    "category_share_monthly": JobTestCase(
        YEAR_BOUNDARY_READINGS,
        [
            (2022, 12, "1", "Sketches", 1, 300, 0.75, None),
            (2022, 12, "7", None, 1, 100, 0.25, None),
            (2023, 1, "1", "Sketches", 1, 400, 1.0, 0.75),
            (2023, 2, "7", None, 1, None, None, None),
        ],
    ),
    "category_period_totals": JobTestCase(
        YEAR_BOUNDARY_READINGS,
        [
            (*period, *totals)
            for periods, rows in [
                (
                    [("overall", "all"), ("year", "2023")],
                    [("1", 400), ("7", None), (None, 400)],
                ),
                (
                    [("year", "2022"), ("month", "2022-12")],
                    [("1", 300), ("7", 100), (None, 400)],
                ),
                ([("month", "2023-01")], [("1", 400), (None, 400)]),
                ([("month", "2023-02")], [("7", None), (None, None)]),
            ]
            for period in periods
            for totals in rows
        ],
        "grain, period, category_id, total_views",
        where="all_categories = (category_id IS NULL) AND total_likes = 50 * total_videos",
    ),
    "top_videos_per_channel": JobTestCase(
        [
            seen(video, views=n)
            for video, n in zip("abcdef", (335, 235, 135, 135, 35, None))
        ],
        [
            (1, "a", 400, 1 / 3),
            (2, "b", 300, 1 / 4),
            (3, "c", 200, 1 / 6),
            (3, "d", 200, 1 / 6),
        ],
        "place, video_id, user_interaction, channel_share",
    ),
    "top_channels_per_category": JobTestCase(
        MULTI_CHANNEL_READINGS,
        [("P", 1, 2, 0.4), ("Q", 2, 1, 0.25), ("R", 3, 1, 0.15), ("S", 3, 1, 0.15)],
        "channel_title, place, total_videos, view_share",
    ),
    "channel_concentration": JobTestCase(
        MULTI_CHANNEL_READINGS, [("1", "Sketches", 2023, 5, 1000, 0.4, 1 / 0.27, 0.32)]
    ),
    "video_category_standing": JobTestCase(
        MULTI_CHANNEL_READINGS,
        [
            ("p1", 1, 5 / 6, 2.0),
            ("q", 2, 4 / 6, 5 / 3),
            *((video, 3, 2 / 6, 1.0) for video in "rs"),
            ("p2", 5, 1 / 6, 2 / 3),
            ("t", 6, 0.0, 1 / 3),
        ],
        "video_id, place, share_below, times_median",
    ),
    "top_channels_by_approval": JobTestCase(
        [
            seen("1", channel_title="Tiny", likes=1, dislikes=0),
            seen("2", channel_title="Big", likes=990, dislikes=10),
            seen(
                "3", channel_title="Off", likes=9999, dislikes=0, ratings_disabled=True
            ),
            seen("4", channel_title="Silent", likes=0, dislikes=0),
        ],
        [
            ("most_liked", 1, "Big", 981),
            ("most_liked", 2, "Tiny", 206),
            ("most_disliked", 1, "Big", 5),
            ("most_disliked", 2, "Tiny", 0),
        ],
        "section, place, channel_title, int(1000 * assured_share)",
    ),
    "time_to_trend": JobTestCase(
        [
            *(seen(str(day), JAN[day]) for day in (1, 2, 5, 11)),
            *(seen("early", day) for day in (date(2022, 12, 31), JAN[3])),
        ],
        [("1", "Sketches", 4, 1, 3.75, 2.5, 8.2, 10)],
    ),
    "disabled_flag_summary": JobTestCase(
        [
            seen(
                str(n), views=2**n, comments_disabled=comments, ratings_disabled=ratings
            )
            for n, (comments, ratings) in enumerate(
                [(0, 0), (1, 0), (0, 1), (1, 1), (None, 0)]
            )
        ],
        [("1", "Sketches", 5, 1, 1, 1, 1, 1, 2 + 8 + 16, 4 + 8)],
    ),
    "counter_correlations": JobTestCase(
        [
            seen("a", views=0, likes=0, dislikes=8),
            seen("b", views=1, likes=2, dislikes=2),
            seen("c", views=3, likes=8, dislikes=0),
            seen("off", comments_disabled=True),
            seen("negative", likes=-1),
        ],
        [
            ("1", "views", "likes", 3, 1.0),
            *(("1", counter, "dislikes", 3, -1.0) for counter in ("views", "likes")),
            *(
                ("1", name, "comment_count", 3, None)
                for name in ("views", "likes", "dislikes")
            ),
        ],
    ),
    "report_like_ratio_monthly": JobTestCase(
        [
            seen(str(n), likes=likes, dislikes=dislikes)
            for n, (likes, dislikes) in enumerate(
                [(900, 1), (70, 0), (50, 0), (39, 0), (39, 0)]
            )
        ],
        [(1, 70, 1.0), (2, 50, 1.0), (3, 39, 1.0), (3, 39, 1.0)],
        "place, likes, like_dislike_ratio",
        where="section = 'likes_ratio'",
    ),
    "rollup_tag": JobTestCase(
        TAGGED_READINGS,
        [
            *((tag, 3, 2, 2000, 150, 15, 30) for tag in "xy"),
            ("z", 2, 2, 2000, 100, 10, 20),
        ],
    ),
    "tag_pairs": JobTestCase(TAGGED_READINGS, [("x", "y", 3, 3, 3, 3 * 4 / 9)]),
    "tag_influence": JobTestCase(
        TAGGED_READINGS,
        [*((tag, 2, 4, (1 - Z_SCORE) / 2) for tag in "xy"), ("z", 2, 2, Z_SCORE)],
    ),
    "top_tags_per_category": JobTestCase(
        [
            *TAGGED_READINGS,
            seen("1", FEB[1], tags="z|c|b|a"),
            seen("6", FEB[9], tags="z"),
        ],
        [
            *(
                (1, rank, *usage, 0)
                for rank, usage in enumerate([("x", 3), ("y", 3), ("z", 2)], 1)
            ),
            (2, 1, "z", 2, 2),
            (2, 2, "a", 1, 0),
            (2, 3, "b", 1, 0),
        ],
        "month, place, tag, videos, previous_videos",
    ),
    "category_coverage": JobTestCase(
        [
            *map(seen, ["a", "a", None]),
            seen("b", category_id="01"),
            seen("c", category_id=None),
        ],
        [
            ("1", "Sketches", "used", 3, 1, True),
            ("2", "Sketches", "unused", 0, 0, True),
            ("10", "Tunes", "unused", 0, 0, False),
            ("11", None, "unused", 0, 0, False),
            ("99", "Never Listed", "unused", 0, 0, False),
            *(
                (category_id, None, "unlisted", 1, 1, False)
                for category_id in ("01", None)
            ),
        ],
    ),
    "feed_calendar_audit": JobTestCase(
        [
            seen("a"),
            seen("a", views="+1000"),
            seen(None),
            seen(None, views=1),
            seen("a", JAN[7]),
        ],
        [(JAN[5], 4, 2, 1, 1), (JAN[6], 0, 0, 0, 0), (JAN[7], 1, 1, 0, 0)],
    ),
    "topic_offset_audit": JobTestCase(
        [
            make_topic_record(offset, None, hour=hour)
            for offset, hour in zip([9, 3, 4, 4, 6], [2, 5, 1, 1, 1])
        ],
        [("videos", 0, 5, 4, 3, 9, 3, 2, 1)],
        table="topic_records",
    ),
    "profile_feed": JobTestCase(
        [seen("a", views=text) for text in (None, "", " ", "7", "7", "🎈🎈")],
        [("trending_feed", "views", 6, 1, 1, 3, 4, 2)],
        where="column_name = 'views'",
    ),
    "validate_feed": JobTestCase(
        [
            seen("sound"),
            seen("#NAME?", views="-01", category_id="01"),
            *[seen("a", None, publish_time="noon", ratings_disabled="unknown")] * 2,
        ],
        [
            ("-01", "video_id,counter,category"),
            *[("1000", "trending_date,publish_time,flag")] * 2,
        ],
        "views, reasons",
    ),
    "salvage_quarantine": JobTestCase(
        [seen("sound"), *made_up.make_repairable_readings()],
        [
            ("r1", "Tunes", JAN[5], 1_234_567, "counter,category"),
            ("r2", "Sketches", JAN[31], 1000, "trending_date,publish_time"),
        ],
        "video_id, category, trending_date, views, repaired",
    ),
    "recover_video_ids": JobTestCase(
        [
            seen(video, channel_title=channel)
            for channel, videos in {
                "One": "a",
                "Two": "bc",
                "None": "",
                None: "d",
            }.items()
            for video in [*videos, "#NAME?"]
        ],
        [
            ("One", "matched", 1),
            ("Two", "ambiguous", None),
            ("None", "surrogate", len("lost-") + 32),
            (None, "unknown", None),
        ],
        "channel_title, basis, length(recovered_id)",
    ),
    "category_title_history": JobTestCase(
        [
            make_topic_record(
                hour,
                {"category_id": "1", "category": title},
                "category_title",
                hour=hour,
            )
            for hour, title in [
                (1, "Brief"),
                (23, "Old"),
                (30, "Old"),
                (50, None),
                (99, "Old"),
            ]
        ],
        [(1, "Old", 1, 3), (2, None, 3, 5), (3, "Old", 5, None)],
        "version_no, category, day(valid_from), day(valid_to)",
        "topic_records",
    ),
    "delivery_impact": JobTestCase(
        [
            {"update_id": update_id, "delivered_at": START, **seen(*update)}
            for update_id, update in enumerate(
                [
                    ("a", FEB[5]),
                    ("b", FEB[9]),
                    ("a", FEB[4]),
                    ("c", JAN[1]),
                    ("new",),
                    ("a", None),
                ]
            )
        ],
        [
            ("later_day", 2, 2, FEB[5], FEB[9]),
            ("same_day", 1, 1, FEB[4], FEB[4]),
            ("earlier_day", 1, 1, JAN[1], JAN[1]),
            ("new_video", 1, 1, JAN[5], JAN[5]),
            ("undated", 1, 1, None, None),
        ],
        "effect, updates, videos, first_date, last_date",
        "feed_updates",
    ),
    "counter_anomalies": JobTestCase(
        [
            *make_daily_readings("first", HUGE, 1000, 1100),
            *make_daily_readings("middle", 1000, HUGE, 1100, 1050),
            *make_daily_readings("last", 1000, 1100, HUGE),
            *make_daily_readings("negative", 2000, -1, 2100),
            *make_daily_readings("dip", 2000, 5, 2100),
            *make_daily_readings("small", 60, 900),
            *make_daily_readings("alone", HUGE),
            *make_daily_readings("unseen", 20),
        ],
        [
            ("first", 1, "views", "spike"),
            ("middle", 2, "views", "spike"),
            ("middle", 4, "views", "fall"),
            ("last", 3, "views", "spike"),
            ("negative", 2, "views", "negative"),
            ("dip", 2, "views", "fall"),
            ("unseen", 1, "likes", "over_views"),
        ],
        "video_id, day(trending_date), counter, finding",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected case, run concurrently as one small job leaves most cores idle."""
    root = tmp_path_factory.mktemp("by-hand")

    def run_job(name: str):
        case = CASES[name]
        tables = {
            "trending_feed": TIMELINE_READINGS,
            "category_titles": LOOKUP,
            case.table: case.rows,
        }
        result_df = all_jobs()[name](
            spark, made_up.write_data_folder(root / name, **tables)
        )
        return (
            result_df.filter(case.where).selectExpr(*case.columns.split(", ")).toArrow()
        )

    tests = (test for test in request.session.items if test.module is request.module)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
