"""The observations table: one reading per video and day, with late corrections upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.parsing import typed
from trendmill.maintenance.deliveries import DELIVERY_COLUMNS, FEED_BATCH
from trendmill.maintenance.months import (
    MONTH_COLUMN,
    month_partition_filter,
    with_month,
)
from trendmill.operators.joins import exceeds_broadcast_threshold, bloom_filter_rows
from trendmill.operators.observations import TIE_BREAK_COLUMNS, observations
from trendmill.operators.readings import (
    has_valid_video_id,
    has_valid_id_and_date,
    parse_readings,
)
from trendmill.operators.snapshots import VIDEO_DAY_KEY
from trendmill.schemas import (
    FEED_UPDATE_SCHEMA,
    READING_SCHEMA,
    READING_COLUMNS,
    to_ddl,
)
from trendmill.sinks.tables import AppendTable, KeyedTable

_SCHEMA = f"{to_ddl(READING_SCHEMA)}, update_id bigint, delivered_at timestamp, outcome string, {MONTH_COLUMN} string"


class StoredObservations:
    """Observations partitioned by month. Each row records the update that wrote it, if any.

    An update replaces a row only if it was delivered later (or at the same time with a greater
    id), so batches can be replayed or applied out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/observations",
            _SCHEMA,
            VIDEO_DAY_KEY,
            [MONTH_COLUMN],
            rebalance=False,
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", FEED_UPDATE_SCHEMA)

    def load(self, readings: DataFrame) -> None:
        """Run the one-time initial load from the typed feed. Call this before any update."""
        null_columns = {
            name: F.lit(None).cast(FEED_UPDATE_SCHEMA[name].dataType)
            for name in DELIVERY_COLUMNS
        }
        base = observations(readings).withColumns(
            {**null_columns, "outcome": F.lit("kept")}
        )
        # Sort for better compression: a video's text columns rarely change from day to day.
        self.table.upsert(
            with_month(base).sortWithinPartitions(MONTH_COLUMN, *VIDEO_DAY_KEY),
            FEED_BATCH,
        )

    def update(self, updates: DataFrame, label: str) -> None:
        """Upsert a batch of raw updates, quarantining those with an invalid video id or date."""
        if self.table.has(label):
            return
        invalid_updates = updates.filter(
            ~has_valid_video_id() | typed("trending_date").isNull()
        )
        new_invalid_updates = invalid_updates.join(
            self.quarantine.read(), "update_id", "left_anti"
        )
        self.quarantine.append(new_invalid_updates, label)

        recency = F.struct("delivered_at", "update_id")
        valid_updates = with_month(
            parse_readings(updates, DELIVERY_COLUMNS).filter(has_valid_id_and_date())
        )
        latest_updates = (
            valid_updates.groupBy(*VIDEO_DAY_KEY, MONTH_COLUMN)
            .agg(
                F.max_by(
                    F.struct(*DELIVERY_COLUMNS, *TIE_BREAK_COLUMNS), recency
                ).alias("update")
            )
            .select(*VIDEO_DAY_KEY, MONTH_COLUMN, "update.*")
        )
        existing = (
            self.table.read()
            .filter(month_partition_filter(valid_updates))
            .select(*VIDEO_DAY_KEY, "outcome", recency.alias("stored_recency"))
        )
        if exceeds_broadcast_threshold(existing):
            existing = bloom_filter_rows(existing, valid_updates, VIDEO_DAY_KEY)
        was_in_feed = F.col("outcome").isin("kept", "updated")
        changes = (
            latest_updates.join(existing, list(VIDEO_DAY_KEY), "left")
            .filter(
                F.col("stored_recency").isNull() | (recency > F.col("stored_recency"))
            )
            .withColumn("outcome", F.when(was_in_feed, "updated").otherwise("inserted"))
        )
        self.table.upsert(changes, label)

    def read(self) -> DataFrame:
        """Return the current rows with ``update_id`` and ``outcome`` (kept, updated, inserted)."""
        return self.table.read().select(*READING_COLUMNS, "update_id", "outcome")
