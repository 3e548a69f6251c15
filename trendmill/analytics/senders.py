"""Change tracking for upstream sources: file header drift and category title history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.csv_text import field_values, first_record
from trendmill.functions.dates import utc_date
from trendmill.operators.payloads import with_payload_fields
from trendmill.schemas import FEED_TOPIC, LOOKUP_FIELDS, LOOKUP_TOPIC, RAW_FEED_SCHEMA
from trendmill.sources.drop_folder import file_kind


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return one row per file kind and header, with its differences from the expected schema.

    Ingestion silently reads missing columns as null and ignores unknown ones, so this report is
    where schema drift surfaces. Files without a parseable header have null ``header_names``.
    """
    header = F.col("header")
    header_variants = (
        files.withColumn("kind", file_kind())
        .filter(F.col("kind").isNotNull())
        .groupBy("kind", field_values(first_record(F.col("content"))).alias("header"))
        .agg(
            F.count("*").alias("files"),
            F.min("dropped_at").alias("first_dropped_at"),
            F.max("dropped_at").alias("last_dropped_at"),
        )
    )
    is_feed = F.col("kind") == FEED_TOPIC
    expected_header = F.when(is_feed, F.lit(RAW_FEED_SCHEMA.names)).otherwise(
        F.lit(list(LOOKUP_FIELDS))
    )
    return header_variants.select(
        "kind",
        F.array_join(header, ",").alias("header_names"),
        "files",
        "first_dropped_at",
        "last_dropped_at",
        F.array_join(F.array_except(expected_header, header), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.array_except(header, expected_header), ",").alias(
            "unknown_columns"
        ),
        (
            F.array_intersect(header, expected_header)
            != F.array_intersect(expected_header, header)
        ).alias("reordered"),
    )


def build_title_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each category's title from the lookup topic.

    The latest record of each UTC day determines that day's title. ``valid_to`` is the first day
    of the next version, and null for the current one. Aggregating by day first keeps window
    partitions small regardless of how often the lookup is published.
    """
    lookup_records = with_payload_fields(
        records.filter(F.col("topic") == LOOKUP_TOPIC), LOOKUP_FIELDS
    )
    latest_record = F.max(
        F.struct("sent_at", "partition_no", "record_offset", "category")
    )
    daily_titles = (
        lookup_records.filter(F.col("readable") & F.col("category_id").isNotNull())
        .groupBy("category_id", utc_date("sent_at").alias("valid_from"))
        .agg(latest_record["category"].alias("category"))
    )
    category_window = Window.partitionBy("category_id").orderBy("valid_from")
    title = F.struct("category")
    flagged_titles = daily_titles.withColumn(
        "changed", ~title.eqNullSafe(F.lag(title).over(category_window))
    )
    return flagged_titles.filter("changed").select(
        "category_id",
        F.row_number().over(category_window).alias("version_no"),
        "category",
        "valid_from",
        F.lead("valid_from").over(category_window).alias("valid_to"),
    )
