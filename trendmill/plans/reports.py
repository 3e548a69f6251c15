"""Jobs that generate the top-three reports, individually or together, and publish them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.analytics.quality import validate_and_split_feed
from trendmill.concurrency import run_concurrently
from trendmill.operators.lookup import with_category
from trendmill.operators.snapshots import latest_readings
from trendmill.plans.inputs import load_lookup, load_readings
from trendmill.reports import catalog, per_period
from trendmill.reports.documents import DocumentFiles
from trendmill.reports.job import run_insights, write_reports, read_report_entries
from trendmill.reports.lists import section_metric
from trendmill.reports.store import APPEARANCES_SQL, ReportStore
from trendmill.sources.scratch import materialize, scratch_path
from trendmill.sources.tables import read_table, table_path


def _run_report(
    spark: SparkSession, data_dir: str, report: catalog.Report
) -> DataFrame:
    """Write one report's document and return its entries as flat rows."""
    lookup = load_lookup(spark, data_dir) if "category" in report.fields else None
    folder = scratch_path(spark, "reports")
    entries = write_reports(load_readings(spark, data_dir), lookup, folder, [report])
    columns = ["place", *report.fields]
    if len(report.sections) > 1:
        columns.insert(0, "section")
    metrics = {section.metric for section in report.sections} - set(report.fields)
    if len(metrics) > 1:
        return entries.select(*columns, section_metric(report.sections).alias("metric"))
    return entries.select(*columns, *metrics)


def report_top_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three videos with the highest user interaction at their latest reading."""
    return _run_report(spark, data_dir, catalog.TOP_INTERACTION)


def report_bottom_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bottom three videos by user interaction. Unparseable counters sort lowest."""
    return _run_report(spark, data_dir, catalog.BOTTOM_INTERACTION)


def report_category_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's top 3 year-end readings by views, comments, likes and interaction."""
    return _run_report(spark, data_dir, catalog.CATEGORY_YEARLY)


def report_like_ratio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's top and bottom videos by like ratio, using their year-end readings."""
    return _run_report(spark, data_dir, catalog.LIKE_RATIO_MONTHLY)


def report_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's top 3 year-end readings, with month, by views, likes and dislikes."""
    return _run_report(spark, data_dir, catalog.CATEGORY_MONTHLY)


def report_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 3 channels by total views, best and worst like ratio, and total comments."""
    return _run_report(spark, data_dir, catalog.TOP_CHANNELS)


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 3 categories by total views, best and worst like ratio, and total comments."""
    return _run_report(spark, data_dir, catalog.TOP_CATEGORIES)


def report_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 3 videos by average daily views, comments per view and likes per view."""
    return _run_report(spark, data_dir, catalog.TOP_VIDEOS)


def top_per_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 videos per category and year for each of four metrics."""
    top_videos = per_period.category_leaders_by_year(load_readings(spark, data_dir))
    return with_category(top_videos, load_lookup(spark, data_dir))


def top_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 videos per category and month by views, likes and dislikes."""
    top_videos = per_period.category_leaders_by_month(load_readings(spark, data_dir))
    return with_category(top_videos, load_lookup(spark, data_dir))


def top_like_ratio_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top and bottom videos by like ratio, using only that month's readings."""
    return per_period.like_ratio_leaders_by_month(load_readings(spark, data_dir))


def insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight JSON reports and read back the entries of their 22 sections."""
    feed_path = table_path(data_dir, "trending_feed")
    lookup_path = table_path(data_dir, "category_titles")
    return run_insights(spark, feed_path, lookup_path, scratch_path(spark, "reports"))


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight reports and return the raw JSON text of every section's entries."""
    folder = scratch_path(spark, "reports")
    write_reports(load_readings(spark, data_dir), load_lookup(spark, data_dir), folder)
    return DocumentFiles(spark, folder).entries().drop("position")


def insights_on_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight reports from valid, deduplicated readings so bad records are not ranked."""
    raw_feed = read_table(spark, data_dir, "trending_feed")
    lookup = load_lookup(spark, data_dir)
    folder = scratch_path(spark, "valid-insights")
    valid_readings, _ = validate_and_split_feed(raw_feed, lookup, f"{folder}/checked")
    write_reports(
        valid_readings.drop("category"), lookup, f"{folder}/reports", distinct=True
    )
    return read_report_entries(spark, f"{folder}/reports")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish report editions excluding, then including, the latest month and return their diff."""
    lookup = load_lookup(spark, data_dir)
    folder = scratch_path(spark, "publication")
    # Both editions end on a month boundary, so they can share the monthly snapshot.
    monthly_snapshot = materialize(
        latest_readings(load_readings(spark, data_dir), "month"), "snapshot"
    )
    latest_month = monthly_snapshot.agg(
        F.trunc(F.max("trending_date"), "month")
    ).first()[0]
    editions = {
        "closed-months": monthly_snapshot.filter(
            F.col("trending_date") < F.lit(latest_month)
        ),
        "all-months": monthly_snapshot,
    }
    write_tasks = (
        partial(write_reports, df, lookup, f"{folder}/{e}")
        for e, df in editions.items()
    )
    run_concurrently(spark, *write_tasks)
    store = ReportStore(spark, f"{folder}/store")
    for edition in editions:
        store.publish(f"{folder}/{edition}", edition)
    return store.changes_since("all-months")


def query_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, then query with SQL where each video, channel or category appears."""
    folder = scratch_path(spark, "publication")
    write_reports(
        load_readings(spark, data_dir),
        load_lookup(spark, data_dir),
        f"{folder}/reports",
    )
    store = ReportStore(spark, f"{folder}/store")
    store.publish(f"{folder}/reports", "first")
    return store.sql(APPEARANCES_SQL)
