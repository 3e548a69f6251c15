"""Approximate aggregations using mergeable sketches, which bound the size of shuffled data.

Sketches are merged in two stages, first within salt buckets (the ``lane`` column), so that no
single task has to fetch a group's sketch from every upstream task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.dates import month_label
from trendmill.functions.tags import split_tags
from trendmill.schemas import COUNTERS
from trendmill.sources.scratch import materialize

# 2^14 HyperLogLog registers: a standard error of 0.8% in 16 KB.
HLL_PRECISION = 14
# KLL sketches of this size have a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8_000
PERCENTILES = (25, 50, 90, 99)

_NUM_SALT_BUCKETS = 256


def _salt_column() -> Column:
    return (F.spark_partition_id() % _NUM_SALT_BUCKETS).alias("lane")


def _drop_null_dates(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("trending_date").isNotNull())


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing values first because HLL skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_PRECISION
    )


def build_monthly_distinct_sketches(readings: DataFrame) -> DataFrame:
    """Build reading counts and video and channel HLL sketches per category, month and salt bucket.

    Sketches of new readings can be appended; ``estimate_distinct_counts`` merges them.
    """
    return (
        _drop_null_dates(readings)
        .groupBy("category_id", month_label().alias("month"), _salt_column())
        .agg(
            F.count("*").alias("readings"),
            _distinct_sketch("video_id").alias("videos"),
            _distinct_sketch("channel_title").alias("channels"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels per category by month, by year and for ``all`` time."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("videos"),
            F.hll_sketch_estimate(F.hll_union_agg("channels")).alias("channels"),
        )
    )


def estimate_counter_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of each counter per category and year, without interpolation."""
    counter_aggs = [
        F.struct(
            F.lit(counter).alias("counter"),
            F.count(counter).alias("readings"),
            F.kll_sketch_agg_bigint(counter, KLL_SIZE).alias("sketch"),
        )
        for counter in COUNTERS
    ]
    sketches = (
        _drop_null_dates(readings)
        .groupBy("category_id", F.year("trending_date").alias("year"), _salt_column())
        .agg(F.array(*counter_aggs).alias("counters"))
        .select("category_id", "year", F.inline("counters"))
        .filter(F.col("readings") > 0)
    )
    group_cols = ["category_id", "year", "counter"]
    probabilities = F.lit([percent / 100 for percent in PERCENTILES])
    merged_sketch = F.kll_merge_agg_bigint("sketch", KLL_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(merged_sketch, probabilities).cast(
        "array<int>"
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    return (
        sketches.groupBy(*group_cols)
        .agg(F.sum("readings").alias("readings"), quantiles.alias("values"))
        .select("*", F.explode_outer(percentile_map).alias("percentile", "estimate"))
        .select(*group_cols, "percentile", "readings", "estimate")
    )


def find_frequent_tags(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the tags that appear in at least ``share`` of each year's readings.

    Counts are exact: partial aggregation before the shuffle makes a sketch unnecessary. Each
    reading is also counted once under a null tag, which gives the yearly total in the same pass.
    """
    tags = F.concat(F.coalesce(split_tags(), F.array()), F.array(F.lit(None)))
    exploded_tags = _drop_null_dates(readings).select(
        F.year("trending_date").alias("year"), F.explode(tags)
    )
    tag_counts = materialize(
        exploded_tags.toDF("year", "tag").groupBy("year", "tag").count(), "tag-counts"
    )
    yearly_totals = tag_counts.filter("tag IS NULL").select(
        "year", F.col("count").alias("year_readings")
    )
    return (
        tag_counts.filter("tag IS NOT NULL")
        .join(yearly_totals, "year")
        .filter(F.col("count") / F.col("year_readings") >= share)
        .select(
            "year", "tag", F.col("count").alias("estimated_readings"), "year_readings"
        )
    )
