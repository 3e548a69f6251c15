"""Stored monthly category rankings, restated when late updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.maintenance.deliveries import MergeTable
from trendmill.maintenance.months import (
    MONTH_COLUMN,
    month_partition_filter,
    with_month,
)
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_readings
from trendmill.reports.catalog import CATEGORY_MONTHLY
from trendmill.reports.per_period import rank_per_period
from trendmill.schemas import READING_SCHEMA, to_ddl
from trendmill.sinks.tables import PartitionTable

_RANKED_FIELDS = (
    *VIDEO_DAY_KEY,
    "category_id",
    "views",
    "likes",
    "dislikes",
    "ratings_disabled",
)
_RANKING_KEYS = ("section", "category_id", "year", "month", "video_id")
_RANKINGS_SCHEMA = (
    "section string, category_id string, year int, month int, video_id string, place int, "
    f"{MONTH_COLUMN} string"
)


class MonthlyRankings(MergeTable):
    """The top three videos per category and month, by views, likes and dislikes.

    The monthly snapshot is also stored, because an unranked video can move up when a ranked video's
    totals are corrected downwards. Both tables are overwritten by month partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{to_ddl(READING_SCHEMA[name] for name in _RANKED_FIELDS)}, {MONTH_COLUMN} string"
        self.snapshot = PartitionTable(
            spark, f"{path}/snapshot", schema, [MONTH_COLUMN]
        )
        self.lists = PartitionTable(
            spark, f"{path}/lists", _RANKINGS_SCHEMA, [MONTH_COLUMN]
        )

    def merge(self, readings: DataFrame, label: str) -> None:
        """Recompute the snapshot and rankings for the months in the batch."""
        if not self.snapshot.has(label):
            dated_readings = readings.filter(F.col("trending_date").isNotNull())
            candidates = with_month(dated_readings.select(*_RANKED_FIELDS))
            if self.snapshot.version():
                candidates = (
                    self.snapshot.read()
                    .filter(month_partition_filter(candidates))
                    .unionByName(candidates)
                )
            self.snapshot.replace_partitions(
                latest_readings(candidates, "month"), label
            )
        if not self.lists.has(label):
            updated_snapshot = self.snapshot.written_by(label)
            self.lists.replace_partitions(
                rank_per_period(updated_snapshot, CATEGORY_MONTHLY, "month"), label
            )

    def restatement(self, label: str) -> DataFrame:
        """Return the videos whose best position in a ranking was changed by batch ``label``."""
        old_rankings = self.lists.read(before=label).withColumnRenamed(
            "place", "old_place"
        )
        new_rankings = self.lists.written_by(label).withColumnRenamed(
            "place", "new_place"
        )
        return (
            old_rankings.filter(month_partition_filter(new_rankings))
            .unionByName(new_rankings, allowMissingColumns=True)
            .groupBy(*_RANKING_KEYS)
            .agg(
                F.min("old_place").alias("old_place"),
                F.min("new_place").alias("new_place"),
            )
            .filter(~F.col("old_place").eqNullSafe(F.col("new_place")))
        )
