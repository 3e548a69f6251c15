"""Merge, batch and preview late-arriving updates."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.dates import utc_date
from trendmill.operators.joins import null_safe_join
from trendmill.operators.readings import parse_readings
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_days
from trendmill.schemas import FEED_UPDATE_SCHEMA
from trendmill.sinks.tables import AppendTable

DELIVERY_COLUMNS = ("update_id", "delivered_at")
# Batch label for a table's initial load from the landed feed.
FEED_BATCH = "feed"


class MergeTable(ABC):
    """A table that merges late updates as ordinary readings, regardless of delivery time."""

    def __init__(self, spark: SparkSession, path: str):
        self._accepted = AppendTable(spark, f"{path}/updates", FEED_UPDATE_SCHEMA)

    @abstractmethod
    def merge(self, readings: DataFrame, label: str) -> None:
        """Merge a batch of typed readings, skipping it if ``label`` was already merged."""

    def load(self, readings: DataFrame) -> None:
        """Run the one-time initial load from the typed feed."""
        self.merge(readings, FEED_BATCH)

    def update(self, updates: DataFrame, label: str) -> None:
        """Merge raw updates with an unseen ``update_id``, so batches may overlap or be re-split.

        Updates are appended to a write-ahead log and merged from there. If the job stops between
        the two steps, the next call completes the merge, regardless of its label.
        """
        self._merge_last_accepted()
        if self._accepted.version():
            id_range = updates.agg(F.min("update_id"), F.max("update_id")).first()
            existing = self._accepted.read().filter(
                F.col("update_id").between(*id_range)
            )
            updates = updates.join(existing, "update_id", "left_anti")
        self._accepted.append(updates, label)
        self._merge_last_accepted()

    def _merge_last_accepted(self) -> None:
        if (label := self._accepted.last_label()) is not None:
            self.merge(parse_readings(self._accepted.written_by(label)), label)


def split_delivery_batches(
    updates: DataFrame, count: int = 2, time: str = "delivered_at"
) -> Iterator[tuple[DataFrame, str]]:
    """Split ``updates`` into ``count`` equal ``time`` intervals and yield (batch, label) pairs.

    Rows from one delivery stay in the same batch. Labels encode the interval and the backlog's row
    count, so they are stable for the same backlog and change when it grows.
    """
    micros = F.unix_micros(time)
    min_micros, max_micros, row_count = updates.agg(
        F.min(micros), F.max(micros), F.count("*")
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // count + 1
    for start in range(min_micros, max_micros + 1, interval):
        end = start + interval - 1
        yield updates.filter(
            micros.between(start, end)
        ), f"delivered-{start}-{end}-of-{row_count}"


def preview_update_effects(updates: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarise how raw ``updates`` would affect the snapshot, per UTC delivery date (dry run).

    ``readings`` is the typed feed or its overall snapshot. Each update is compared independently
    with its video's latest date there. ``later_day`` replaces the video's rows, ``same_day`` adds
    a row, ``new_video`` inserts the video, and ``earlier_day`` and ``undated`` are no-ops.
    ``first_date`` and ``last_date`` show how far back monthly results would be restated.
    """
    trending_date = F.col("trending_date")
    latest_date = F.col("latest_date")
    update_counts = (
        parse_readings(updates, keep=["delivered_at"], fields=VIDEO_DAY_KEY)
        .groupBy(utc_date("delivered_at").alias("delivery_date"), *VIDEO_DAY_KEY)
        .count()
    )
    latest_per_video = latest_days(readings).withColumnRenamed(
        "trending_date", "latest_date"
    )
    effect = (
        F.when(trending_date.isNull(), "undated")
        .when(latest_date.isNull(), "new_video")
        .when(trending_date > latest_date, "later_day")
        .when(trending_date == latest_date, "same_day")
        .otherwise("earlier_day")
    )
    return (
        null_safe_join(update_counts, latest_per_video, ["video_id"], "left")
        .groupBy("delivery_date", effect.alias("effect"))
        .agg(
            F.sum("count").alias("updates"),
            F.count_distinct("video_id").alias("videos"),
            F.min(trending_date).alias("first_date"),
            F.max(trending_date).alias("last_date"),
        )
    )
