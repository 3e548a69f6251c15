"""Topic consumers. Both take a stream of rows matching ``TOPIC_RECORD_SCHEMA``.

A record is identified by its topic, partition and offset, and may be redelivered at any time.
"""

import logging
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.concurrency import run_concurrently
from trendmill.functions.dates import utc_date
from trendmill.functions.parsing import typed
from trendmill.operators.lookup import prepare_lookup, with_category
from trendmill.operators.payloads import with_payload_fields
from trendmill.operators.readings import parse_readings
from trendmill.schemas import (
    FEED_FIELDS,
    FEED_TOPIC,
    LOOKUP_TOPIC,
    TOPIC_RECORD_SCHEMA,
    to_ddl,
    string_fields,
)
from trendmill.sinks.lake import TopicFiles
from trendmill.sinks.tables import AppendTable, KeyedTable
from trendmill.sources.scratch import materialize
from trendmill.streaming.job import StreamJob, cached

log = logging.getLogger(__name__)

RECORD_KEY = ["topic", "partition_no", "record_offset"]
# The topics to ingest and the maximum number of records per file for each.
RECORDS_PER_FILE = {FEED_TOPIC: 40948, LOOKUP_TOPIC: 33}

_PAYLOAD_FIELDS = (*FEED_FIELDS, "category")
_KEY_SCHEMA = to_ddl(TOPIC_RECORD_SCHEMA[name] for name in RECORD_KEY)
_MAX_RANGE_FILTERS = 32


def _build_offset_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate covering all offsets in ``batch_df``, for data skipping by file statistics.

    Offsets mostly increase, so the redelivery check skips nearly all historical data.
    """
    offset_ranges = (
        batch_df.groupBy(
            F.pmod(F.hash("topic", "partition_no"), F.lit(_MAX_RANGE_FILTERS))
        )
        .agg(
            F.collect_set("partition_no"),
            F.min("record_offset"),
            F.max("record_offset"),
        )
        .collect()
    )
    filters = (
        F.col("partition_no").isin(partitions)
        & F.col("record_offset").between(min_offset, max_offset)
        for _, partitions, min_offset, max_offset in offset_ranges
    )
    return reduce(or_, filters, F.lit(False))


class TopicLanding(StreamJob):
    """Writes each record exactly once to Snappy files matching ``<folder>/<topic>/*/<topic>*``.

    Payloads that are not a single complete JSON object are quarantined with their offsets.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        super().__init__(spark, folder)
        schema = f"{_KEY_SCHEMA}, sent_at timestamp, {to_ddl(string_fields(_PAYLOAD_FIELDS))}"
        self.topics = {
            topic: TopicFiles(spark, folder, topic, schema, max_records, file_format)
            for topic, max_records in RECORDS_PER_FILE.items()
        }
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", TOPIC_RECORD_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("topic").isin(*self.topics))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        for topic_files in self.topics.values():
            topic_files.recover()
        new_df = batch_df.dropDuplicates(RECORD_KEY)
        tables = [*self.topics.values(), self.quarantine]
        if any(table.version() for table in tables):
            key_dfs = (table.read().select(*RECORD_KEY) for table in tables)
            existing_keys_df = reduce(DataFrame.unionByName, key_dfs).filter(
                _build_offset_range_filter(batch_df)
            )
            new_df = new_df.join(existing_keys_df, RECORD_KEY, "left_anti")
        parsed_df = with_payload_fields(new_df, _PAYLOAD_FIELDS)
        is_valid = F.col("readable")
        with cached(
            parsed_df.withColumn("payload", F.when(~is_valid, F.col("payload")))
        ) as records_df:
            topic_writes = (
                partial(
                    table.append,
                    records_df.filter(is_valid & (F.col("topic") == topic)),
                    label,
                )
                for topic, table in self.topics.items()
            )
            quarantine_write = partial(
                self.quarantine.append, records_df.filter(~is_valid), label
            )
            run_concurrently(self.spark, *topic_writes, quarantine_write)

    def read(self) -> DataFrame:
        """Return the landed records from both topics."""
        return reduce(
            DataFrame.unionByName, (table.read() for table in self.topics.values())
        )

    def compact(self) -> None:
        """Compact both topics' small files; see ``TopicFiles.compact``. Pause ingestion first."""
        run_concurrently(self.spark, *(table.compact for table in self.topics.values()))

    def files(self) -> DataFrame:
        """Return one row per landed file across both topics; see ``TopicFiles.summary``."""
        return reduce(
            DataFrame.unionByName, (table.summary() for table in self.topics.values())
        )

    def lookup(self) -> DataFrame:
        """Return the validated lookup with the most recently sent title for each category id."""
        latest_record = F.max(
            F.struct("sent_at", "partition_no", "record_offset", "category")
        )
        titles_df = (
            self.topics[LOOKUP_TOPIC]
            .read()
            .filter(F.col("category_id").isNotNull())
            .groupBy("category_id")
            .agg(latest_record["category"].alias("category"))
        )
        return prepare_lookup(materialize(titles_df, "landed-lookup"))

    def readings(self) -> DataFrame:
        """Return the landed feed as typed readings, each with its partition and offset."""
        return parse_readings(
            self.topics[FEED_TOPIC].read(), keep=["partition_no", "record_offset"]
        )

    def titled_readings(self) -> DataFrame:
        """Return ``readings`` with category titles, logging the feed row count and both schemas."""
        readings_df = self.readings()
        lookup_df, row_count = run_concurrently(
            self.spark, self.lookup, readings_df.count
        )
        log.info("landed lookup: %s", lookup_df.schema.simpleString())
        log.info(
            "landed feed: %d rows of %s", row_count, readings_df.schema.simpleString()
        )
        return with_category(readings_df, lookup_df)

    def reconcile(self, source_df: DataFrame) -> DataFrame:
        """Reconcile the lake by offset against ``source_df``, a batch read of the sent records.

        Returns counts per topic and partition: distinct ``records`` sent, rows ``landed`` and
        ``quarantined``, and records that are ``missing``, duplicated (``doubled``) or stored but
        ``never_sent``. The last three are 0 if every record was ingested exactly once.
        """
        datasets = {
            "sent": self.prepare(source_df),
            "landed": self.read(),
            "quarantined": self.quarantine.read(),
        }
        key_dfs = (
            df.select(*RECORD_KEY, F.lit(name).alias("at"))
            for name, df in datasets.items()
        )
        count_exprs = (F.count_if(F.col("at") == name).alias(name) for name in datasets)
        counts_df = (
            reduce(DataFrame.unionByName, key_dfs)
            .groupBy(*RECORD_KEY)
            .agg(*count_exprs)
        )
        was_sent = F.col("sent") > 0
        stored_count = F.col("landed") + F.col("quarantined")
        return counts_df.groupBy("topic", "partition_no").agg(
            F.count_if(was_sent).alias("records"),
            F.sum("landed").alias("landed"),
            F.sum("quarantined").alias("quarantined"),
            F.count_if(stored_count == 0).alias("missing"),
            F.count_if(stored_count > 1).alias("doubled"),
            F.count_if(~was_sent).alias("never_sent"),
        )


class IngestMonitor(StreamJob):
    """Counts deliveries and distinct, malformed and late records per topic and UTC send date."""

    # A reading is late if it is sent more than this many days after its trending date.
    ALLOWED_DELAY_DAYS = 1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "topic string, sent_date date, deliveries bigint, records bigint, "
            "unreadable_records bigint, late_records bigint, max_delay_days int"
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, keys=["topic", "sent_date"]
        )
        self.seen = AppendTable(spark, f"{folder}/seen", _KEY_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sent_date = utc_date("sent_at")
        return with_payload_fields(stream_df, ["trending_date"]).select(
            *RECORD_KEY,
            sent_date.alias("sent_date"),
            "readable",
            F.when(
                F.col("readable"), F.datediff(sent_date, typed("trending_date"))
            ).alias("delay"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.groupBy(*batch_df.columns).count()) as records_df:
            seen_keys_df = self.seen.read(before=label)
            if self.seen.version():
                seen_keys_df = seen_keys_df.filter(
                    _build_offset_range_filter(records_df)
                )
            flagged_df = records_df.join(
                seen_keys_df.withColumn("seen", F.lit(True)), RECORD_KEY, "left"
            )
            is_new = F.col("seen").isNull()
            updates_df = flagged_df.groupBy(*self.counts.keys).agg(
                F.sum("count").alias("deliveries"),
                F.count_if(is_new).alias("records"),
                F.count_if(is_new & ~F.col("readable")).alias("unreadable_records"),
                F.count_if(is_new & (F.col("delay") > self.ALLOWED_DELAY_DAYS)).alias(
                    "late_records"
                ),
                F.max("delay").alias("max_delay_days"),
            )
            run_concurrently(
                self.spark,
                lambda: self.counts.accumulate(
                    updates_df, label, maxima=["max_delay_days"]
                ),
                lambda: self.seen.append(flagged_df.filter(is_new), label),
            )

    def read(self) -> DataFrame:
        return self.counts.read()
