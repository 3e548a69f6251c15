"""Column lists and explicit schemas for the inputs and the typed feed.

A *reading* is one row of the feed: a video's cumulative counts on a single trending date.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COUNTERS = ("views", "likes", "dislikes", "comment_count")
FLAGS = ("comments_disabled", "ratings_disabled")

# The fields of a reading, in the order that producers write them.
FEED_FIELDS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    *COUNTERS,
    *FLAGS,
)
LOOKUP_FIELDS = ("category_id", "category")

FEED_TOPIC = "videos"
LOOKUP_TOPIC = "category_title"


def string_fields(names: Iterable[str]) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


RAW_FEED_SCHEMA = StructType(string_fields([*FEED_FIELDS, "description"]))

LOOKUP_SCHEMA = StructType(string_fields(LOOKUP_FIELDS))

FEED_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("delivered_at", TimestampType()),
        *string_fields(FEED_FIELDS),
    ]
)

SPOOL_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("dropped_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("record_offset", LongType()),
        StructField("topic", StringType()),
        StructField("partition_no", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

READING_SCHEMA = StructType(
    [
        *string_fields(["video_id", "category_id"]),
        StructField("trending_date", DateType()),
        *string_fields(["title", "channel_title"]),
        StructField("publish_time", TimestampType()),
        StructField("tags", StringType()),
        *(StructField(name, IntegerType()) for name in COUNTERS),
        *(StructField(name, BooleanType()) for name in FLAGS),
    ]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

ENRICHED_READING_SCHEMA = StructType(
    [*READING_SCHEMA[:2], *string_fields(["category"]), *READING_SCHEMA[2:]]
)
ENRICHED_READING_COLUMNS = tuple(ENRICHED_READING_SCHEMA.names)


def to_ddl(fields: Iterable[StructField]) -> str:
    """Format fields as a DDL string that can be extended with more columns."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )
