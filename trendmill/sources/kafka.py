"""Stream Kafka topics as ``TOPIC_RECORD_SCHEMA`` rows. Requires the ``spark-sql-kafka`` package."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.schemas import FEED_TOPIC, LOOKUP_TOPIC

# At about 1 KB per record, this matches the size of a file-based micro-batch.
BATCH_RECORDS_PER_CORE = 1_000_000


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the schema that the landing jobs expect."""
    return kafka_df.select(
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = (FEED_TOPIC, LOOKUP_TOPIC),
) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offsets, reading any backlog in bounded batches."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return as_topic_records(spark.readStream.load(format="kafka", **options))
