"""Jobs that build the typed feed and its snapshots, metrics and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.dates import year_and_month
from trendmill.functions.metrics import engagement_metrics
from trendmill.operators.lookup import with_category
from trendmill.operators.observations import observations_with_counts
from trendmill.operators.readings import engaged_readings
from trendmill.operators.rollups import rollup
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_readings
from trendmill.plans.inputs import load_lookup, load_readings
from trendmill.schemas import READING_COLUMNS
from trendmill.sources.scratch import materialize


def type_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed as a typed table with category titles. Unparseable values become null."""
    enriched = with_category(
        load_readings(spark, data_dir), load_lookup(spark, data_dir)
    )
    return materialize(enriched, "typed-feed")


def latest_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's readings on its latest trending day."""
    snapshot = latest_readings(load_readings(spark, data_dir))
    return with_category(snapshot, load_lookup(spark, data_dir))


def latest_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's readings on its latest trending day of every year."""
    snapshot = latest_readings(load_readings(spark, data_dir), "year")
    with_period = snapshot.withColumn("year", F.year("trending_date"))
    return with_category(with_period, load_lookup(spark, data_dir))


def latest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's readings on its latest day per month, flagging its last of the year."""
    snapshot = latest_readings(
        load_readings(spark, data_dir), "month", {"last_of_year": "year"}
    )
    with_period = snapshot.withColumns(year_and_month())
    ordered = with_period.select(*READING_COLUMNS, "year", "month", "last_of_year")
    return with_category(ordered, load_lookup(spark, data_dir))


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the greatest reading per valid video id and day, with the source row count."""
    deduplicated = observations_with_counts(load_readings(spark, data_dir))
    return deduplicated.select(*READING_COLUMNS, "readings")


def video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five engagement metrics for each video's latest reading."""
    metrics = (metric.alias(name) for name, metric in engagement_metrics().items())
    return latest_readings(load_readings(spark, data_dir)).select(
        *VIDEO_DAY_KEY, *metrics
    )


def engaged_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with at least five comments per thousand views or four likes per hundred."""
    engaged = engaged_readings(latest_readings(load_readings(spark, data_dir)))
    return engaged.select(
        "criterion", *VIDEO_DAY_KEY, "channel_title", "views", "ratio"
    )


def rollup_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's totals and like/dislike ratio from its videos' latest readings."""
    return rollup(latest_readings(load_readings(spark, data_dir)), ["channel_title"])


def rollup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's title, totals and like/dislike ratio from the latest readings."""
    totals = rollup(latest_readings(load_readings(spark, data_dir)), ["category_id"])
    return with_category(totals, load_lookup(spark, data_dir))
