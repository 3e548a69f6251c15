"""Stored tables for the overall snapshot and the channel totals derived from it."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmill.maintenance.deliveries import MergeTable
from trendmill.operators.joins import null_safe_join, join_selected_keys
from trendmill.operators.rollups import TOTAL_COLUMNS, with_total_ratio
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_days
from trendmill.schemas import COUNTERS, READING_SCHEMA, READING_COLUMNS
from trendmill.sinks.tables import KeyedTable
from trendmill.sources.scratch import materialize


class StoredSnapshot(MergeTable):
    """Each video's readings for its latest date, maintained incrementally.

    Readings with a later date replace all of a video's rows, those with the same date are appended,
    and earlier or null dates are ignored. The result is independent of batching and order.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = READING_COLUMNS
    ):
        super().__init__(spark, path)
        self.columns = list(columns)
        schema = StructType([READING_SCHEMA[name] for name in columns])
        self.table = KeyedTable(
            spark, f"{path}/readings", schema, ["video_id"], sequence_by="trending_date"
        )

    def merge(self, readings: DataFrame, label: str) -> None:
        """Upsert the batch's latest rows per video, reading only id and date from existing rows."""
        if self.table.has(label):
            return
        latest_keys = latest_days(readings)
        if self.table.version():
            latest_keys = self.table.unless_outdated(
                materialize(latest_keys, "batch-days")
            )
        self.table.upsert(
            join_selected_keys(readings, latest_keys, VIDEO_DAY_KEY), label
        )

    def read(self) -> DataFrame:
        return self.table.read()


# Track a non-null count per total so that it reverts to null once all its values are retracted.
_NON_NULL_COUNT_COLUMNS = {counter: f"known_{counter}" for counter in COUNTERS}
_SUM_COLUMNS = (*TOTAL_COLUMNS, *_NON_NULL_COUNT_COLUMNS.values())


class StoredChannelTotals(MergeTable):
    """Channel totals over the overall snapshot, maintained incrementally from signed deltas."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = [*VIDEO_DAY_KEY, "channel_title", *COUNTERS]
        self.snapshot = StoredSnapshot(spark, f"{path}/snapshot", columns)
        schema = ", ".join(
            ["channel_title string", *(f"{name} bigint" for name in _SUM_COLUMNS)]
        )
        self.table = KeyedTable(spark, f"{path}/totals", schema, keys=["channel_title"])

    def merge(self, readings: DataFrame, label: str) -> None:
        """Upsert the channels changed by the batch and delete those with no remaining rows."""
        self.snapshot.merge(readings, label)
        if self.table.has(label):
            return
        inserted = self.snapshot.table.written_by(label).withColumn("sign", F.lit(1))
        retracted = self.snapshot.table.replaced_by(label).withColumn("sign", F.lit(-1))
        deltas = _signed_channel_deltas(inserted.unionByName(retracted))
        deltas = deltas.filter(reduce(or_, (F.col(name) != 0 for name in _SUM_COLUMNS)))
        self.table.accumulate(deltas, label, delete_where=F.col("total_videos") == 0)

    def read(self) -> DataFrame:
        """Return the current totals, with the same columns and null semantics as a full rollup."""
        totals = {
            f"total_{counter}": F.when(F.col(count_col) > 0, F.col(f"total_{counter}"))
            for counter, count_col in _NON_NULL_COUNT_COLUMNS.items()
        }
        return with_total_ratio(
            self.table.read()
            .withColumns(totals)
            .drop(*_NON_NULL_COUNT_COLUMNS.values())
        )


def _signed_channel_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate snapshot rows with a ``sign`` of 1 or -1 into per-channel deltas."""
    sign, zero = F.col("sign").cast("long"), F.lit(0)
    deltas = {"total_videos": sign}
    for counter, count_col in _NON_NULL_COUNT_COLUMNS.items():
        deltas[f"total_{counter}"] = sign * F.coalesce(counter, zero)
        deltas[count_col] = F.nvl2(counter, sign, zero)
    return changes.groupBy("channel_title").agg(
        *(F.sum(deltas[name]).alias(name) for name in _SUM_COLUMNS)
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with an ``outcome``: ``new``, ``removed``, ``changed`` or ``same``."""
    previous_totals = before.select(
        "channel_title", F.struct(*TOTAL_COLUMNS).alias("earlier")
    )
    outcome = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("total_videos").isNull(), "removed")
        .when(F.col("earlier") == F.struct(*TOTAL_COLUMNS), "same")
        .otherwise("changed")
    )
    return (
        null_safe_join(after, previous_totals, ["channel_title"], "full")
        .withColumn("outcome", outcome)
        .fillna(0, ["total_videos", "like_dislike_ratio"])
        .drop("earlier")
    )
