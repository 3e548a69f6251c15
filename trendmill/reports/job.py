"""The insights job: generate the JSON reports from the ingested feed and category lookup."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendmill.concurrency import run_concurrently
from trendmill.operators.lookup import prepare_lookup
from trendmill.operators.readings import parse_readings
from trendmill.reports.catalog import REPORTS, Report
from trendmill.reports.documents import (
    ENTRY_SUMMARY_COLUMNS,
    DocumentFiles,
    parse_entries,
    raise_if_reports_exist,
    write_documents,
)
from trendmill.reports.lists import ranked_entries
from trendmill.sources.tables import read_feed, read_lookup

log = logging.getLogger(__name__)


def write_reports(
    readings: DataFrame,
    lookup: DataFrame | None,
    folder: str,
    reports: Sequence[Report] = REPORTS,
    distinct: bool = False,
) -> DataFrame:
    """Rank typed readings, write one JSON document per report and return the ``ranked_entries``.

    Fails fast with ``FileExistsError`` if any of the reports already exists in ``folder``.
    """
    raise_if_reports_exist(readings.sparkSession, folder, reports)
    entries = ranked_entries(readings, lookup, reports, distinct)
    write_documents(entries, reports, folder)
    log.info("wrote %d reports to %s", len(reports), folder)
    return entries


def read_report_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in ``folder`` and return one summary row per entry."""
    return parse_entries(DocumentFiles(spark, folder).entries()).select(
        *ENTRY_SUMMARY_COLUMNS
    )


def run_insights(
    spark: SparkSession,
    feed_path: str,
    lookup_path: str,
    folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all eight reports from the feed and lookup at the given paths or glob patterns.

    Logs the row counts of both inputs and returns the entries read back from ``folder``.
    """
    raw_feed = read_feed(spark, feed_path, file_format)
    raw_lookup = read_lookup(spark, lookup_path, file_format)
    lookup, row_count = run_concurrently(
        spark, lambda: prepare_lookup(raw_lookup), raw_feed.count
    )
    log.info("feed: %d rows", row_count)
    write_reports(parse_readings(raw_feed), lookup, folder)
    return read_report_entries(spark, folder)
