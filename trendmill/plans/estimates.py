"""Approximate aggregations with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.analytics import estimates
from trendmill.plans.inputs import load_readings
from trendmill.sources.scratch import materialize


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels per category by month, year and all time (sketches)."""
    sketches = estimates.build_monthly_distinct_sketches(load_readings(spark, data_dir))
    return estimates.estimate_distinct_counts(materialize(sketches, "reach-sketches"))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 90th and 99th percentiles of each counter per category and year."""
    return estimates.estimate_counter_quantiles(load_readings(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tags that appear in at least 1% of a year's readings, with their counts."""
    return estimates.find_frequent_tags(load_readings(spark, data_dir), share=0.01)
