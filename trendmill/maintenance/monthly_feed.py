"""The full typed feed, stored as a table partitioned by trending month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.maintenance.deliveries import FEED_BATCH
from trendmill.maintenance.months import (
    MONTH_COLUMN,
    month_partition_filter,
    with_month,
)
from trendmill.operators.readings import parse_readings
from trendmill.schemas import READING_SCHEMA, to_ddl
from trendmill.sinks.tables import AppendTable


class MonthlyFeed:
    """Append-only table of all readings. Each load reads and writes only the affected months."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{to_ddl(READING_SCHEMA)}, update_id bigint, {MONTH_COLUMN} string"
        self.table = AppendTable(spark, path, schema, partition_by=[MONTH_COLUMN])

    def load(self, readings: DataFrame) -> None:
        """Run the one-time initial load from the typed feed, with a null ``update_id``."""
        feed_rows = readings.withColumn("update_id", F.lit(None).cast("long"))
        self.table.append(with_month(feed_rows), FEED_BATCH)

    def update(self, updates: DataFrame, label: str) -> None:
        """Append raw updates with an unseen ``update_id``, so batches may overlap."""
        if self.table.has(label):
            return
        incoming = with_month(parse_readings(updates, keep=["update_id"]))
        existing = self.table.read().filter(
            month_partition_filter(incoming) & F.col("update_id").isNotNull()
        )
        self.table.append(incoming.join(existing, "update_id", "left_anti"), label)

    def summary(self) -> DataFrame:
        """Return feed and update row counts, distinct videos and total views for each month."""
        return (
            self.table.read()
            .groupBy(MONTH_COLUMN)
            .agg(
                F.count_if(F.col("update_id").isNull()).alias("feed_rows"),
                F.count("update_id").alias("added_rows"),
                F.count_distinct("video_id").alias("videos"),
                F.sum("views").alias("total_views"),
            )
        )
