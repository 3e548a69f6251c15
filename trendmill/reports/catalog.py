"""Declarative definitions of the eight reports and their 22 ranked sections."""

from dataclasses import dataclass
from enum import Enum

from trendmill.functions.metrics import COMMENTS_CRITERION, LIKES_CRITERION
from trendmill.operators.rollups import TOTAL_COLUMNS
from trendmill.schemas import ENRICHED_READING_COLUMNS


class Source(Enum):
    """The dataset that a report ranks."""

    VIDEOS = "each video's latest readings"
    VIDEO_YEARS = "each video's latest readings in every year"
    CHANNELS = "channel totals over the videos' latest readings"
    CATEGORIES = "category totals over the videos' latest readings"


@dataclass(frozen=True)
class Section:
    """Definition of one ranked list in a report.

    Rows are sorted by ``metric``, with null as the lowest value, then by the tiebreaker ``then``
    descending. A row is eligible only if its ``unless`` flag is false (not null) and its metric is
    at least ``minimum``. Both filters apply to the snapshot, with no fallback to earlier readings.
    """

    name: str
    metric: str
    ascending: bool = False
    then: str | None = None
    unless: str | None = None
    minimum: float | None = None


@dataclass(frozen=True)
class Report:
    """Definition of one report document.

    Each entry contains its rank (``place``), the ``fields`` and the section's metric.

    If ``within`` is set (``category_id`` or ``trending_month``), rows are ranked per group and ties
    share a rank. Otherwise each section has three entries, with ties broken by ``entity``
    ascending.
    """

    id: str
    name: str
    folder: str
    source: Source
    sections: tuple[Section, ...]
    fields: tuple[str, ...] = ENRICHED_READING_COLUMNS
    entity: str = "video_id"
    within: str | None = None


_VIEWS = Section("views", "views")
_LIKES = Section("likes", "likes", unless="ratings_disabled")
_DISLIKES = Section("dislikes", "dislikes", unless="ratings_disabled")
_COMMENTS = Section("comment_count", "comment_count", unless="comments_disabled")
_INTERACTION = Section("user_interaction", "user_interaction")
_TOTALS_SECTIONS = (
    Section("total_views", "total_views"),
    Section("likes_ratio", "like_dislike_ratio"),
    Section("dislikes_ratio", "like_dislike_ratio", ascending=True),
    Section("total_comment_count", "total_comment_count"),
)

# Consumers of the published documents depend on these ids, names, folders and section names.
TOP_INTERACTION = Report(
    id="top3UserInteraction",
    name="Top 3 videos by user interaction",
    folder="top_3_user_interaction",
    source=Source.VIDEOS,
    sections=(_INTERACTION,),
)
BOTTOM_INTERACTION = Report(
    id="bottom3UserInteraction",
    name="Bottom 3 videos by user interaction",
    folder="bottom_3_user_interaction",
    source=Source.VIDEOS,
    sections=(Section("user_interaction", "user_interaction", ascending=True),),
)
CATEGORY_YEARLY = Report(
    id="top3ByCategoryYearly",
    name="Top 3 videos of each category in each year",
    folder="top_3_by_category_yearly",
    source=Source.VIDEO_YEARS,
    sections=(_VIEWS, _COMMENTS, _LIKES, _INTERACTION),
    fields=(*ENRICHED_READING_COLUMNS, "year", "user_interaction"),
    within="category_id",
)
LIKE_RATIO_MONTHLY = Report(
    id="top3LikesDislikesRatioMonthly",
    name="Top 3 videos of each month by their likes and dislikes ratio",
    folder="top_3_likes_dislikes_ratio_monthly",
    source=Source.VIDEO_YEARS,
    sections=(
        Section(
            "likes_ratio", "like_dislike_ratio", then="likes", unless="ratings_disabled"
        ),
        Section(
            "dislikes_ratio",
            "like_dislike_ratio",
            ascending=True,
            then="dislikes",
            unless="ratings_disabled",
        ),
    ),
    fields=(*ENRICHED_READING_COLUMNS, "year", "month", "like_dislike_ratio"),
    within="trending_month",
)
CATEGORY_MONTHLY = Report(
    id="top3ByCategoryMonthly",
    name="Top 3 videos of each category in each month",
    folder="top_3_by_category_monthly",
    source=Source.VIDEO_YEARS,
    sections=(_VIEWS, _LIKES, _DISLIKES),
    fields=(*ENRICHED_READING_COLUMNS, "year", "month"),
    within="category_id",
)
TOP_CHANNELS = Report(
    id="top3Channels",
    name="Top 3 channels",
    folder="top_3_channels",
    source=Source.CHANNELS,
    sections=_TOTALS_SECTIONS,
    fields=("channel_title", *TOTAL_COLUMNS, "like_dislike_ratio"),
    entity="channel_title",
)
TOP_CATEGORIES = Report(
    id="top3Categories",
    name="Top 3 categories",
    folder="top_3_categories",
    source=Source.CATEGORIES,
    sections=_TOTALS_SECTIONS,
    fields=("category_id", "category", *TOTAL_COLUMNS, "like_dislike_ratio"),
    entity="category_id",
)
TOP_VIDEOS = Report(
    id="top3Videos",
    name="Top 3 videos",
    folder="top_3_videos",
    source=Source.VIDEOS,
    sections=(
        Section("avg_daily_views", "avg_daily_views"),
        Section(
            "comment_view_ratio",
            "comment_view_ratio",
            unless=COMMENTS_CRITERION.disabled_flag,
            minimum=COMMENTS_CRITERION.minimum,
        ),
        Section(
            "like_view_ratio",
            "like_view_ratio",
            unless=LIKES_CRITERION.disabled_flag,
            minimum=LIKES_CRITERION.minimum,
        ),
    ),
)

REPORTS = (
    TOP_INTERACTION,
    BOTTOM_INTERACTION,
    CATEGORY_YEARLY,
    LIKE_RATIO_MONTHLY,
    CATEGORY_MONTHLY,
    TOP_CHANNELS,
    TOP_CATEGORIES,
    TOP_VIDEOS,
)
