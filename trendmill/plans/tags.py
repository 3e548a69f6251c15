"""Jobs that analyze tag usage and the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.analytics import tags
from trendmill.plans.inputs import load_readings


def rollup_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video counts, channel counts and counter totals by tag."""
    return tags.compute_tag_totals(load_readings(spark, data_dir))


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used tags per category and month, with their prior-month usage."""
    return tags.rank_monthly_tags(load_readings(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur in at least three videos, with their support and lift."""
    return tags.compute_tag_cooccurrence(load_readings(spark, data_dir), min_videos=3)


def tag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tag centrality with ten iterations of weighted PageRank on the co-occurrence graph."""
    return tags.compute_tag_pagerank(load_readings(spark, data_dir), iterations=10)
