"""Cluster channels into audience types by viewer engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.sources.scratch import materialize

ENGAGEMENT_FEATURES = {
    "like_level": "total_likes",
    "dislike_level": "total_dislikes",
    "comment_level": "total_comment_count",
}


def cluster_audience_types(
    channel_totals: DataFrame, types: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster channels by k-means on ln((total + 1) / views) of likes, dislikes and comments.

    Channels with a null title, no views, or a null or negative total are excluded.
    """
    valid_channels = channel_totals.filter(
        F.col("channel_title").isNotNull() & (F.col("total_views") > 0)
    )
    for total_col in ENGAGEMENT_FEATURES.values():
        valid_channels = valid_channels.filter(F.col(total_col) >= 0)
    features = (
        F.log((F.col(total_col) + 1) / F.col("total_views")).alias(feature_col)
        for feature_col, total_col in ENGAGEMENT_FEATURES.items()
    )
    channels = materialize(
        valid_channels.select("channel_title", *features), "channel-levels"
    )
    if channels.isEmpty():
        return channels.withColumn("cluster_no", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(ENGAGEMENT_FEATURES), outputCol="features"
    ).transform(channels)
    k_means = KMeans(
        k=types, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    )
    return k_means.fit(vectors).transform(vectors).drop("features")
