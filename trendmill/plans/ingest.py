"""Ingestion jobs: load spool files and topic records into landing tables and publish reports."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.maintenance.deliveries import split_delivery_batches
from trendmill.reports.documents import ENTRY_SUMMARY_COLUMNS
from trendmill.sources.scratch import scratch_path
from trendmill.sources.tables import read_table, stream_table
from trendmill.streaming.flow import run_flow, run_topic_flow
from trendmill.streaming.ingest import (
    FeedIngest,
    FileLedger,
    LookupIngest,
    TopicProducer,
)
from trendmill.streaming.topics import TopicLanding


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feed file into a landing table exactly once, quarantining bad records."""
    job = FeedIngest(spark, scratch_path(spark, "feed-ingest"))
    job.run(stream_table(spark, data_dir, "spool_files"))
    return job.landed.read()


def ingest_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lookup files into a table with the latest title for each category id."""
    job = LookupIngest(spark, scratch_path(spark, "lookup-ingest"))
    job.run(stream_table(spark, data_dir, "spool_files"))
    return job.titles.read().select("category_id", "category", "file_id")


def spool_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the status, header, and valid and invalid record counts of each spool file."""
    job = FileLedger(spark, scratch_path(spark, "file-ledger"))
    job.run(stream_table(spark, data_dir, "spool_files"))
    return job.ledger.read()


def files_to_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert spool file records to JSON messages with offsets, stored in one log per topic."""
    job = TopicProducer(spark, scratch_path(spark, "topic-log"))
    job.catch_up(read_table(spark, data_dir, "spool_files"))
    return job.log.read().drop("sent_at")


def land_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into compressed files in the data lake with exactly-once semantics."""
    job = TopicLanding(spark, scratch_path(spark, "lake"))
    job.run(stream_table(spark, data_dir, "topic_records"))
    return job.read()


def compact_topic_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics as Avro in two batches, run compaction, and list the resulting files."""
    job = TopicLanding(spark, scratch_path(spark, "lake"), file_format="avro")
    records = job.prepare(read_table(spark, data_dir, "topic_records"))
    for batch, label in split_delivery_batches(records, count=2, time="sent_at"):
        job.apply(batch, label)
    job.compact()
    return job.files()


def load_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics, then read the lake by glob as a typed feed with category titles."""
    job = TopicLanding(spark, scratch_path(spark, "lake"))
    job.run(stream_table(spark, data_dir, "topic_records"))
    return job.titled_readings()


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics, then reconcile offsets to check each record is stored exactly once."""
    job = TopicLanding(spark, scratch_path(spark, "lake"))
    job.run(stream_table(spark, data_dir, "topic_records"))
    return job.reconcile(read_table(spark, data_dir, "topic_records"))


def files_to_published_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline from spool files to the report store and return its entries."""
    store = run_flow(
        stream_table(spark, data_dir, "spool_files"), scratch_path(spark, "flow")
    )
    return store.entries().select(*ENTRY_SUMMARY_COLUMNS)


def topics_to_published_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable topic pipeline via an Avro data lake and return the published entries."""
    records = stream_table(spark, data_dir, "topic_records")
    store = run_topic_flow(
        records, scratch_path(spark, "topic-flow"), file_format="avro"
    )
    return store.entries().select(*ENTRY_SUMMARY_COLUMNS)
