"""Time-based train/test split and evaluation metrics shared by the predictive models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.operators.distribution import with_running_total

HOLDOUT_DAYS = 90


class EvaluationResult(NamedTuple):
    """Predictions and evaluation metrics for the holdout set."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def get_cutoff_date(df: DataFrame, holdout_days: int) -> Column:
    """Return the date ``holdout_days`` before the latest ``trending_date``, as a literal."""
    cutoff = df.agg(F.date_sub(F.max("trending_date"), holdout_days)).first()[0]
    return F.lit(cutoff).cast("date")


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Compute ROC AUC, counting ties as 0.5. Return None unless both classes are present."""
    class_counts = df.groupBy(probability_col).agg(
        F.lit(0).alias("curve"),
        F.count_if(label_col).cast("double").alias("true"),
        F.count_if(~F.col(label_col)).cast("double").alias("false"),
    )
    negatives_below = F.col("before") + F.col("false") / 2
    pair_counts = with_running_total(
        class_counts, ["curve"], [probability_col], "false"
    )
    pair_counts = pair_counts.withColumn("wins", F.col("true") * negatives_below)
    return pair_counts.agg(
        F.try_divide(F.sum("wins"), F.sum("true") * F.sum("false"))
    ).first()[0]
