"""Exact running totals, ranks and percentiles for groups too large for one task.

A window over a whole group sorts it in one task. Here each group is range-partitioned into *blocks*
by sort order. Each block is sorted independently and offset by the total of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.sources.scratch import materialize

# Bucket on the high 16 of 32 bits: at most 65,536 blocks per group and distinct values per block.
_VALUE_BLOCK_BITS = 16


def _running_total_by_block(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before`` and ``total``. The ``block`` column must be non-decreasing in ``order_by``.

    Each block gets a leading offset row holding the total weight of all preceding blocks. It goes
    through the same shuffle as the block's own rows, which avoids a join.
    """
    group_window = Window.partitionBy(*group_cols)
    block_offset = F.sum(weight_col).over(group_window.orderBy("block")) - F.col(
        weight_col
    )
    offset_rows = (
        df.groupBy(*group_cols, "block")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *group_cols,
            "block",
            block_offset.alias(weight_col),
            F.sum(weight_col).over(group_window).alias("whole")
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(F.col("whole").isNull(), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            {
                "before": F.sum(weight_col).over(preceding_window),
                "total": F.max("whole").over(preceding_window),
            }
        )
        .filter(F.col("whole").isNull())
        .drop("whole", "block")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add sums of ``weight_col`` over a group's preceding rows (``before``) and all (``total``).

    ``order_by`` must be unique within a group. Blocks are ranges of about equal size. Their bounds
    are sampled, so the assignment is materialized to keep it stable across task retries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "block", F.spark_partition_id()
    )
    return _running_total_by_block(
        materialize(partitioned, "ranges"), group_cols, order_by, weight_col
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram of the 32-bit integer ``value_col`` per group, nulls first.

    Returns the group, the value and three row counts: ``equal`` to the value, ``before`` it
    (smaller) and in ``total``. Any number of ties is pre-aggregated before the first shuffle.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("equal"))
    blocks = histogram.withColumn("block", F.shiftright(value_col, _VALUE_BLOCK_BITS))
    return _running_total_by_block(blocks, group_cols, [value_col], "equal")


def descending_rank() -> Column:
    """Rank ``cumulative_value_counts`` output: 1 plus the group's rows with a greater value."""
    return F.col("total") - F.col("before") - F.col("equal") + 1


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate ``cumulative_value_counts`` into an exact, linearly interpolated percentile."""
    position = fraction * (F.col("total") - 1)
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col(value_col))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
