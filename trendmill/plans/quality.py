"""Data quality jobs: profile, validate, audit and repair the ingested data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.analytics import plausibility, quality, repairs, senders
from trendmill.operators import validation
from trendmill.plans.inputs import load_lookup, load_readings
from trendmill.sources.scratch import materialize, scratch_path
from trendmill.sources.tables import read_table


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing, unparseable and distinct values for each feed and lookup column."""
    feed_profile, lookup_profile = (
        quality.profile_columns(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("trending_feed", "category_titles")
    )
    return feed_profile.unionByName(lookup_profile)


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantine tables; return quarantined rows with reasons."""
    raw_feed = read_table(spark, data_dir, "trending_feed")
    lookup = load_lookup(spark, data_dir)
    _, quarantine = quality.validate_and_split_feed(
        raw_feed, lookup, scratch_path(spark, "validation")
    )
    return quarantine


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lookup coverage of the feed: unmatched ids, unused ids and duplicate titles."""
    raw_feed = read_table(spark, data_dir, "trending_feed")
    return quality.audit_lookup_coverage(
        raw_feed, read_table(spark, data_dir, "category_titles")
    )


def feed_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed by date for missing days, duplicate rows and conflicting readings."""
    return quality.audit_daily_completeness(load_readings(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing, redelivered and out-of-order records."""
    return quality.audit_offsets(read_table(spark, data_dir, "topic_records"))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counters that parse but are negative, spiking, greater than views or decreasing."""
    return plausibility.detect_counter_anomalies(load_readings(spark, data_dir))


def salvage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined readings that pass validation once normalized to the feed's format."""
    raw_feed = read_table(spark, data_dir, "trending_feed")
    lookup = load_lookup(spark, data_dir)
    quarantine = validation.rejected(validation.validate_readings(raw_feed, lookup))
    return repairs.repair_quarantined_rows(
        materialize(quarantine, "quarantine"), lookup
    )


def recover_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use channel and publish time to identify videos with missing or corrupt ids."""
    return repairs.recover_ids(load_readings(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct spool file header with its missing and unknown columns."""
    return senders.detect_header_drift(read_table(spark, data_dir, "spool_files"))


def category_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category id's title history from the lookup topic, with validity dates."""
    return senders.build_title_history(read_table(spark, data_dir, "topic_records"))
