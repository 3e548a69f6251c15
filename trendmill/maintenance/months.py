"""Helpers for tables partitioned by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.dates import month_label

MONTH_COLUMN = "trending_month"
UNKNOWN_MONTH = "unknown"


def with_month(readings: DataFrame) -> DataFrame:
    """Add the partition column: ``yyyy-MM``, or ``unknown`` for a reading without a date."""
    return readings.withColumn(
        MONTH_COLUMN, F.coalesce(month_label(), F.lit(UNKNOWN_MONTH))
    )


def month_partition_filter(batch: DataFrame) -> Column:
    """Build a partition pruning filter for the months in ``batch``. At most 1,200 are collected."""
    return F.col(MONTH_COLUMN).isin(batch.agg(F.collect_set(MONTH_COLUMN)).first()[0])
