"""Observations: readings deduplicated by video and day, the basis of all time series analyses.

Readings without a valid id or date are dropped. Among duplicates the greatest row is kept, compared
field by field in ``TIE_BREAK_COLUMNS`` order with nulls lowest, so values from different rows are
never mixed and the result does not depend on arrival order.

Each task keeps only its top reading per group before the shuffle, so a heavily duplicated video
causes no skew. Callers specify the fields they need: later tie-break columns cannot affect those
and are pruned from the scan. When all string columns of a large feed are needed, a Bloom filter
lets readings without duplicates bypass the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from trendmill.operators.joins import exceeds_broadcast_threshold, split_by_bloom_filter
from trendmill.operators.ranking import first_n
from trendmill.operators.readings import has_valid_video_id, has_valid_id_and_date
from trendmill.operators.snapshots import VIDEO_DAY_KEY
from trendmill.schemas import COUNTERS, FLAGS
from trendmill.sources.scratch import materialize

TIE_BREAK_COLUMNS = (
    *COUNTERS,
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    *FLAGS,
)


def _get_tie_break_columns(fields: Sequence[str]) -> tuple[str, ...]:
    return TIE_BREAK_COLUMNS[: max(map(TIE_BREAK_COLUMNS.index, fields)) + 1]


def _select_max_per_group(
    readings: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    *primary_order: Column
) -> DataFrame:
    order_by = [*primary_order, *map(F.desc_nulls_last, _get_tie_break_columns(fields))]
    top_rows = first_n(readings.filter(has_valid_video_id()), order_by, group_cols, n=1)
    # Null dates sort last. Filtering them out earlier would parse every date twice.
    return top_rows.filter(F.col("trending_date").isNotNull()).select(
        *VIDEO_DAY_KEY, *fields
    )


def observations(
    readings: DataFrame, fields: Sequence[str] = TIE_BREAK_COLUMNS
) -> DataFrame:
    """Deduplicate to one row per video and day: ``video_id``, ``trending_date`` and ``fields``."""
    if list(fields) == ["views"]:
        # The max of a single numeric column is a hash aggregation, which needs no sort.
        by_video_day = readings.filter(has_valid_id_and_date()).groupBy(*VIDEO_DAY_KEY)
        return by_video_day.agg(F.max("views").alias("views"))
    if "tags" not in _get_tie_break_columns(fields) or not exceeds_broadcast_threshold(
        readings
    ):
        return _select_max_per_group(readings, fields, VIDEO_DAY_KEY)
    duplicate_keys = (
        readings.filter(has_valid_id_and_date())
        .groupBy(*VIDEO_DAY_KEY)
        .count()
        .filter("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.select(*VIDEO_DAY_KEY), "repeated-days")
    possible_duplicates, unique_rows = split_by_bloom_filter(
        readings, duplicate_keys, VIDEO_DAY_KEY
    )
    unique_rows = unique_rows.filter(has_valid_id_and_date()).select(
        *VIDEO_DAY_KEY, *fields
    )
    return unique_rows.union(
        _select_max_per_group(possible_duplicates, fields, VIDEO_DAY_KEY)
    )


def observations_with_counts(readings: DataFrame) -> DataFrame:
    """Return ``observations`` with all fields, plus each one's source row count in ``readings``."""
    return (
        readings.filter(has_valid_id_and_date())
        .groupBy(*VIDEO_DAY_KEY)
        .agg(
            F.max(F.struct(*TIE_BREAK_COLUMNS)).alias("row"),
            F.count("*").alias("readings"),
        )
        .select(*VIDEO_DAY_KEY, "row.*", "readings")
    )


def first_observations(readings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each ``video_id`` with its first ``trending_date`` and that day's ``fields``."""
    return _select_max_per_group(
        readings, fields, ["video_id"], F.asc_nulls_last("trending_date")
    )


def last_observations(
    readings: DataFrame, fields: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return each video's last ``trending_date`` and its ``fields``, overall or ``per`` period."""
    return _select_max_per_group(
        readings, fields, ["video_id", *per], F.desc_nulls_last("trending_date")
    )


def group_by_video(readings: DataFrame) -> GroupedData:
    """Group readings with a valid id and date by video, to run the aggregates below in one pass."""
    return readings.filter(has_valid_id_and_date()).groupBy("video_id")


def earliest_date_sort_key() -> Column:
    """Return a sort key that is highest for the earliest ``trending_date``."""
    return -F.unix_date("trending_date")


def first_row(fields: Sequence[str]) -> Column:
    """Aggregate to the video's first observation, as a struct with its date and ``fields``."""
    return F.max(
        F.struct(
            earliest_date_sort_key(), "trending_date", *_get_tie_break_columns(fields)
        )
    )


def last_row(fields: Sequence[str]) -> Column:
    """Aggregate to the video's last observation, as a struct with its date and ``fields``."""
    return F.max(F.struct("trending_date", *_get_tie_break_columns(fields)))


def count_trending_days() -> Column:
    """Collect the video's distinct trending dates. The date range bounds the size of the set."""
    return F.collect_set("trending_date")


def video_window() -> WindowSpec:
    """Return a per-video window ordered by date. At most one observation a day prevents skew."""
    return Window.partitionBy("video_id").orderBy("trending_date")


def counter_delta(counter: str) -> Column:
    """Return a counter's 64-bit change from the video's previous observation to this one."""
    return F.col(counter).cast("long") - F.lag(counter).over(video_window())


def collection_days(readings: DataFrame) -> DataFrame:
    """Return the distinct observation dates, numbered in order by ``day_no``.

    The feed's date range has at most 36,525 days, so the result gets a broadcast hint.
    """
    days = readings.filter(has_valid_video_id()).select("trending_date").distinct()
    calendar = days.agg(F.sort_array(count_trending_days()).alias("days"))
    return F.broadcast(
        calendar.select(F.posexplode("days").alias("day_no", "trending_date"))
    )
