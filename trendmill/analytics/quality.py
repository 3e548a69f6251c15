"""Data quality checks on the landed data. Review the results before relying on the rankings."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.parsing import PARSERS
from trendmill.operators import validation
from trendmill.schemas import READING_COLUMNS

log = logging.getLogger(__name__)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts of null, empty, unparseable and distinct values per string column.

    The table is scanned once. Values are counted first, so each distinct one is parsed only once.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    row_count = F.col("rows")
    unpivoted = df.unpivot([], df.columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    placeholder_rows = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("rows")
    )
    value_counts = (
        unpivoted.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(column_name, value)
        .agg(F.sum(row_count).alias("rows"))
    )
    is_unparseable = F.coalesce(
        *(
            F.when(column_name == field, parse(value).isNull())
            for field, parse in PARSERS.items()
        )
    )
    metric_conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "unreadable_count": value.isNotNull() & is_unparseable,
    }
    return value_counts.groupBy(column_name).agg(
        *(
            F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def validate_and_split_feed(
    raw_feed: DataFrame, lookup: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the ``verdict=accepted`` and ``verdict=quarantine`` partitions to ``output_dir``.

    Returns both as DataFrames and logs how many rows fail each check. The feed is read and parsed
    only once.
    """
    is_invalid = F.col("reasons") != ""
    validated = validation.validate_readings(raw_feed, lookup).withColumns(
        {
            **{field: F.when(is_invalid, F.col(field)) for field in PARSERS},
            "verdict": F.when(is_invalid, "quarantine").otherwise("accepted"),
        }
    )
    validated.write.partitionBy("verdict").parquet(output_dir)
    materialized = raw_feed.sparkSession.read.schema(validated.schema).parquet(
        output_dir
    )
    valid_rows = validation.select_valid_rows(
        materialized.filter("verdict = 'accepted'")
    )
    quarantined_rows = validation.rejected(
        materialized.filter("verdict = 'quarantine'")
    )
    failure_counts = (
        F.count_if(validation.has_failed_check(check)).alias(check)
        for check in validation.CHECKS
    )
    log.info(
        "rows failing each check: %s",
        quarantined_rows.agg(*failure_counts).first().asDict(),
    )
    return valid_rows, quarantined_rows


def audit_lookup_coverage(raw_feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify each category id in the feed or lookup as ``used``, ``unused`` or ``unlisted``."""
    feed_counts = raw_feed.groupBy("category_id").agg(
        F.count("*").alias("feed_rows"), F.count_distinct("video_id").alias("videos")
    )
    ids_per_title = F.count("category").over(Window.partitionBy("category"))
    flagged_lookup = lookup.withColumn("shared_title", ids_per_title > 1)
    status = (
        F.when(F.col("feed_rows").isNull(), "unused")
        .when(F.col("shared_title").isNull(), "unlisted")
        .otherwise("used")
    )
    return (
        feed_counts.join(flagged_lookup, "category_id", "full")
        .withColumn("status", status)
        .fillna({"feed_rows": 0, "videos": 0, "shared_title": False})
        .select(
            "category_id", "category", "status", "feed_rows", "videos", "shared_title"
        )
    )


def audit_daily_completeness(readings: DataFrame) -> DataFrame:
    """Count rows, videos, duplicates and conflicts per day, zero-filling gaps in the date range."""
    dated_readings = readings.filter(F.col("trending_date").isNotNull())
    distinct_readings = dated_readings.groupBy(*READING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    video_day_counts = distinct_readings.groupBy("trending_date", "video_id").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions")
    )
    metrics = {
        "feed_rows": F.sum("rows"),
        "videos": F.count("*"),
        "repeated_rows": F.sum(F.col("rows") - F.col("versions")),
        "conflicting_videos": F.count_if(F.col("versions") > 1),
    }
    day = F.col("day")
    daily_counts = video_day_counts.groupBy(F.col("trending_date").alias("day")).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    # The unpartitioned window is safe because there is only one row per day.
    gap_end = F.coalesce(F.date_sub(F.lead(day).over(Window.orderBy(day)), 1), day)
    gap_filled = daily_counts.withColumn("gap_end", gap_end).withColumn(
        "trending_date", F.explode(F.sequence(day, "gap_end"))
    )
    has_data = F.col("trending_date") == day
    return gap_filled.select(
        "trending_date",
        *(F.when(has_data, F.col(name)).otherwise(0).alias(name) for name in metrics),
    )


_PARTITION_KEYS = ("topic", "partition_no")
# Window partitions hold at most 4,096 records in the first pass and 262,144 ranges in later ones.
_OFFSET_BLOCK_BITS = (12, 30, 48, 64)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report redelivered, missing and out-of-order records per topic partition.

    Comparing each record with its predecessor would put a whole partition into one task. Instead,
    each record starts as a single-offset range, and adjacent ranges are merged hierarchically,
    counting gaps and out-of-order records at each range boundary.
    """
    offset = F.col("record_offset")
    offset_ranges = records.groupBy(*_PARTITION_KEYS, offset.alias("first_offset")).agg(
        F.count("*").alias("deliveries"),
        F.lit(1).alias("records"),
        F.max(offset).alias("last_offset"),
        F.min("sent_at").alias("first_sent"),
        F.min("sent_at").alias("last_sent"),
        *(F.lit(0).alias(name) for name in ("gaps", "out_of_order")),
    )
    for block_bits in _OFFSET_BLOCK_BITS:
        offset_ranges = _merge_offset_ranges(offset_ranges, block_bits)
    missing_count = (
        F.col("last_offset") - F.col("first_offset") - (F.col("records") - 1)
    )
    return offset_ranges.select(
        *_PARTITION_KEYS,
        "deliveries",
        "records",
        "first_offset",
        "last_offset",
        missing_count.alias("missing_offsets"),
        "gaps",
        "out_of_order",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, block_bits: int) -> DataFrame:
    """Merge the offset ranges within each aligned block of ``2 ** block_bits`` offsets."""
    group_cols = list(_PARTITION_KEYS)
    if block_bits < 64:
        offset_ranges = offset_ranges.withColumn(
            "block", F.shiftright("first_offset", block_bits)
        )
        group_cols.append("block")
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    flagged_ranges = offset_ranges.withColumns(
        {
            "gap": F.col("first_offset") > F.lag("last_offset").over(offset_window) + 1,
            "disorder": F.col("first_sent") < F.lag("last_sent").over(offset_window),
        }
    )
    return flagged_ranges.groupBy(*group_cols).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_sent", "first_offset").alias("first_sent"),
        F.max_by("last_sent", "first_offset").alias("last_sent"),
        (F.sum("gaps") + F.count_if("gap")).alias("gaps"),
        (F.sum("out_of_order") + F.count_if("disorder")).alias("out_of_order"),
    )
