"""Predict a video's category from its title and tags."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.tags import NO_TAGS
from trendmill.models.holdout import HOLDOUT_DAYS, EvaluationResult, get_cutoff_date
from trendmill.operators.observations import last_observations
from trendmill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Words are hashed into this many buckets, so the model's size does not grow with the vocabulary.
NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.3


def _tokenize() -> Column:
    """Extract distinct lowercase tokens from the title and tags, in any Unicode script."""
    text = F.lower(F.concat_ws(" ", "title", F.nullif("tags", F.lit(NO_TAGS))))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def suggest_categories(
    readings: DataFrame, lookup: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> EvaluationResult:
    """Train a naive Bayes classifier on videos up to the cutoff whose category is in ``lookup``.

    Predicts for all other videos: held-out labelled videos (subset ``test``), which are used to
    measure accuracy, and those with a null or unknown category (subset ``unlabelled``).
    """
    known_categories = lookup.select("category_id", F.lit(True).alias("labelled"))
    videos = materialize(
        last_observations(readings, ["title", "category_id", "tags"])
        .join(known_categories, "category_id", "left")
        .fillna({"labelled": False}),
        "video-texts",
    )
    is_training = F.col("labelled") & (
        F.col("trending_date") <= get_cutoff_date(videos, holdout_days)
    )
    videos = videos.withColumn("words", _tokenize())
    predictions = _fit_predict(
        videos.filter(is_training), videos.filter(~is_training)
    ).select(
        "video_id",
        F.when(F.col("labelled"), "test").otherwise("unlabelled").alias("subset"),
        "category_id",
        "predicted_category_id",
    )
    predictions = materialize(predictions, "suggested-categories")

    per_category = (
        predictions.filter(F.col("subset") == "test")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("videos"),
            F.count_if(F.col("category_id") == F.col("predicted_category_id")).alias(
                "correct"
            ),
        )
    )
    metrics = per_category.agg(
        (F.sum("correct") / F.sum("videos")).alias("accuracy"),
        (F.max("videos") / F.sum("videos")).alias("commonest_share"),
    ).first()
    log.info("category suggestions: %s", metrics.asDict())
    return EvaluationResult(predictions, metrics.asDict())


def _fit_predict(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to ``predict_df``; null if ``train_df`` is empty."""
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        only_category = next(iter(indexer.labels), None)
        return predict_df.withColumn(
            "predicted_category_id", F.lit(only_category).cast("string")
        )
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category_id",
            labels=indexer.labels,
        ),
    ]
    return (
        Pipeline(stages=stages).fit(indexer.transform(train_df)).transform(predict_df)
    )
