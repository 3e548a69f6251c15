"""End-to-end pipelines from incoming CSV files or topics to published reports.

A pipeline can be rerun after an interruption or when new input arrives: every stage skips
completed work. Each report edition is named after the versions of the landed tables, so it is
generated only once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmill.concurrency import run_concurrently
from trendmill.reports.catalog import REPORTS
from trendmill.reports.documents import find_missing_reports
from trendmill.reports.job import write_reports
from trendmill.reports.store import ReportStore
from trendmill.sinks.lake import TopicFiles
from trendmill.sinks.tables import StoredTable
from trendmill.streaming.ingest import FeedIngest, LookupIngest
from trendmill.streaming.topics import TopicLanding


def run_flow(files_df: DataFrame, folder: str) -> ReportStore:
    """Ingest a stream of files, then write and publish the eight reports under ``folder``."""
    spark = files_df.sparkSession
    feed_job = FeedIngest(spark, f"{folder}/feed")
    lookup_job = LookupIngest(spark, f"{folder}/lookup")
    run_concurrently(
        spark, lambda: feed_job.run(files_df), lambda: lookup_job.run(files_df)
    )
    edition = _get_edition_label(feed_job.landed, lookup_job.titles)
    return _publish(spark, folder, edition, feed_job.readings, lookup_job.lookup)


def run_topic_flow(
    records_df: DataFrame, folder: str, file_format: str = "parquet"
) -> ReportStore:
    """Ingest a topic record stream, then write and publish the eight reports under ``folder``."""
    spark = records_df.sparkSession
    landing = TopicLanding(spark, f"{folder}/lake", file_format)
    landing.run(records_df)
    return _publish(
        spark,
        folder,
        _get_edition_label(*landing.topics.values()),
        landing.readings,
        landing.lookup,
    )


def _get_edition_label(*tables: StoredTable | TopicFiles) -> str:
    return "-".join(["edition", *(str(table.version()) for table in tables)])


def _publish(
    spark: SparkSession,
    folder: str,
    edition: str,
    load_readings: Callable[[], DataFrame],
    load_lookup: Callable[[], DataFrame],
) -> ReportStore:
    """Write any missing reports and publish the edition. Inputs are loaded only if needed."""
    reports_dir = f"{folder}/reports/{edition}"
    if missing_reports := find_missing_reports(spark, reports_dir, REPORTS):
        write_reports(load_readings(), load_lookup(), reports_dir, missing_reports)
    store = ReportStore(spark, f"{folder}/store")
    store.publish(reports_dir, edition)
    return store
