"""Snapshots: every video's readings on its latest trending day, overall or per year or month.

Counters are cumulative, so any sum or comparison across videos starts from a snapshot. All rows on
the latest day are kept, including duplicates. Rows with a null date are dropped, and all null ids
are treated as one video.

The latest dates are found by aggregation, which reduces a hot id on the map side, and are joined
back on id *and* date, which spreads it across dates and lets AQE split any remaining skew. A window
over the id would send all of its rows through one task. If the join may shuffle the feed, a Bloom
filter first drops most undated and older rows.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.operators.joins import (
    exceeds_broadcast_threshold,
    join_selected_keys,
    bloom_filter_rows,
)
from trendmill.sources.scratch import materialize

Grain = Literal["overall", "year", "month"]

VIDEO_DAY_KEY = ("video_id", "trending_date")


def _video_period(grain: Grain) -> list[Column]:
    if grain == "overall":
        return [F.col("video_id")]
    if grain not in ("year", "month"):
        raise ValueError(f"unknown grain {grain!r}")
    return [F.col("video_id"), F.trunc("trending_date", grain)]


def latest_days(readings: DataFrame, grain: Grain = "overall") -> DataFrame:
    """Return ``video_id`` and the latest ``trending_date`` for each video and period."""
    return (
        readings.groupBy(*_video_period(grain))
        .agg(F.max("trending_date").alias("trending_date"))
        .filter(F.col("trending_date").isNotNull())
        .select(*VIDEO_DAY_KEY)
    )


def latest_readings(
    readings: DataFrame,
    grain: Grain = "overall",
    flag_grains: Mapping[str, Grain] | None = None,
) -> DataFrame:
    """Return the snapshot of ``readings`` at the given grain.

    A coarser snapshot is a subset of a finer one. ``flag_grains`` maps new boolean column names to
    coarser grains; each column flags the rows that are also in that snapshot. This yields several
    snapshots from one shuffle of the feed.
    """
    latest_keys = latest_days(readings, grain)
    if exceeds_broadcast_threshold(readings):
        latest_keys = materialize(latest_keys, "latest-days")
        readings = bloom_filter_rows(readings, latest_keys, VIDEO_DAY_KEY)
    for flag_col, flag_grain in (flag_grains or {}).items():
        latest_keys = latest_keys.withColumn(
            flag_col, F.lit(True) if flag_grain == grain else _is_latest(flag_grain)
        )
    return join_selected_keys(readings, latest_keys, VIDEO_DAY_KEY)


def _is_latest(grain: Grain) -> Column:
    """Check whether a row has its video's latest date at ``grain``.

    Apply to ``latest_days`` of a finer grain, where the date range bounds each video's row count.
    """
    period_window = Window.partitionBy(*_video_period(grain))
    return F.col("trending_date") == F.max("trending_date").over(period_window)
