"""Jobs that train models on the feed and log their accuracy on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.models.audiences import cluster_audience_types
from trendmill.models.categories import suggest_categories
from trendmill.models.next_day import forecast_views, predict_exits
from trendmill.models.topics import discover_topics
from trendmill.plans.feed import rollup_channel
from trendmill.plans.inputs import load_lookup, load_readings


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the title and tags of each recent or uncategorized video."""
    readings = load_readings(spark, data_dir)
    lookup = load_lookup(spark, data_dir)
    return suggest_categories(readings, lookup).predictions


def forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day total views for observations from the last 90 days."""
    return forecast_views(load_readings(spark, data_dir)).predictions


def predict_chart_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-day chart exit probability for observations from the last 90 days."""
    return predict_exits(load_readings(spark, data_dir)).predictions


def cluster_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into four audience types by likes, dislikes and comments per view."""
    return cluster_audience_types(rollup_channel(spark, data_dir), types=4)


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive topics more granular than categories from shared tags and assign one to each video."""
    return discover_topics(load_readings(spark, data_dir))
