"""Loaders for the feed and the category lookup, the two inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators.lookup import prepare_lookup
from trendmill.operators.readings import parse_readings
from trendmill.sources.tables import read_table


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed from ``data_dir`` and parse it into typed readings."""
    return parse_readings(read_table(spark, data_dir, "trending_feed"))


def load_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category lookup from ``data_dir``, validating its size and id uniqueness."""
    return prepare_lookup(read_table(spark, data_dir, "category_titles"))
