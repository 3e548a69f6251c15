"""Aggregate snapshot rows by channel, category or any other key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.metrics import like_dislike_ratio
from trendmill.schemas import COUNTERS

TOTAL_COLUMNS = ("total_videos", *(f"total_{counter}" for counter in COUNTERS))


def counter_totals() -> list[Column]:
    """Return a 64-bit sum expression for each counter, null for a group with only nulls."""
    return [F.sum(counter).alias(f"total_{counter}") for counter in COUNTERS]


def with_total_ratio(totals: DataFrame) -> DataFrame:
    """Add the ``like_dislike_ratio`` of the totals."""
    ratio = like_dislike_ratio("total_likes", "total_dislikes")
    return totals.withColumn("like_dislike_ratio", ratio)


def rollup(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its totals and their like/dislike ratio.

    ``total_videos`` counts snapshot rows, including duplicates on a video's latest day.
    """
    totals = snapshot.groupBy(*keys).agg(
        F.count("*").alias("total_videos"), *counter_totals()
    )
    return with_total_ratio(totals)
