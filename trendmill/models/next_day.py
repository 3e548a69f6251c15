"""Predict a video's next-day view count and whether it leaves the trending list.

Both are linear models over the same features, which use no data after the observation date.
They are fitted to the weighted means of *bins* of similar examples. The number of bins does not
grow with the feed, so the examples are scanned twice regardless of the number of iterations.
"""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.metrics import days_since_publishing
from trendmill.models.holdout import (
    HOLDOUT_DAYS,
    EvaluationResult,
    area_under_roc,
    get_cutoff_date,
)
from trendmill.operators.observations import collection_days, observations, video_window
from trendmill.operators.snapshots import VIDEO_DAY_KEY
from trendmill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Daily log growth is clipped to this range so that a corrupt counter cannot skew a model.
GROWTH_RANGE = (-0.5, 2.0)
# Columns to bin on, and the number of bins per unit of each column's natural log.
_BINS_PER_LOG_UNIT = {"days_listed": 3, "age": 3, "growth": 3, "views": 1}
_RIDGE_PENALTY = 1e-6


def _clip_growth(growth: Column) -> Column:
    return F.least(F.greatest(growth, F.lit(GROWTH_RANGE[0])), F.lit(GROWTH_RANGE[1]))


def _build_history(readings: DataFrame) -> DataFrame:
    """Materialize observations with their point-in-time features and next-day labels."""
    day = F.col("trending_date")
    log_views = F.log("views")
    window = video_window()
    gap_days = F.datediff(day, F.lag(day).over(window))
    growth = (log_views - F.lag(log_views).over(window)) / gap_days
    days_listed = F.row_number().over(window)
    age = days_since_publishing()
    is_listed_next_day = F.datediff(F.lead(day).over(window), day).eqNullSafe(1)
    history = observations(readings, ["views", "publish_time"]).select(
        *VIDEO_DAY_KEY,
        "views",
        days_listed.alias("days_listed"),
        F.when(age >= 0, age).otherwise(days_listed + 2).alias("age"),
        F.when(growth > 0, _clip_growth(growth)).alias("growth"),
        F.when(is_listed_next_day, F.lead("views").over(window)).alias("next_views"),
        (~is_listed_next_day).alias("exited"),
    )
    return materialize(history, "video-history")


def _build_features() -> dict[str, Column]:
    """Build non-null feature expressions. Note that ``log`` returns null for non-positive input."""
    log_views = F.log("views")
    days_listed = F.col("days_listed")
    last_growth = F.coalesce("growth", F.lit(0.0))
    no_last_growth = F.col("growth").isNull().cast("double")
    # Next-day log growth, assuming the video gains the same number of views every day.
    steady_growth = F.log1p(1 / (F.col("age") + 1))
    return {
        "log_views": F.coalesce(log_views, F.lit(0.0)),
        "no_views": log_views.isNull().cast("double"),
        "novelty": 1 / days_listed,
        "log_days_listed": F.log(days_listed),
        "steady_growth": steady_growth,
        "steady_growth_squared": steady_growth * steady_growth,
        "last_growth": last_growth,
        "last_growth_squared": last_growth * last_growth,
        "last_growth_when_young": last_growth * steady_growth,
        "no_last_growth": no_last_growth,
        "steady_growth_without_last": no_last_growth * steady_growth,
    }


def _weighted_bin_means(examples: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Materialize each bin's total ``weight`` and weighted means of ``values``.

    Dates are weighted equally, so a day flooded with videos by a faulty source cannot skew a model.
    """
    weight = F.col("weight")
    daily_weights = examples.groupBy("trending_date").agg(
        (1 / F.count("*")).alias("weight")
    )
    means = (
        (F.sum(value * weight) / F.sum(weight)).alias(name)
        for name, value in values.items()
    )
    bins = (
        examples.join(F.broadcast(daily_weights), "trending_date")
        .groupBy(
            *(
                F.floor(F.log(name) * resolution)
                for name, resolution in _BINS_PER_LOG_UNIT.items()
            )
        )
        .agg(F.sum(weight).alias("weight"), *means)
    )
    return materialize(bins.select("weight", *values), "training-cells")


def _fit_glm(examples: DataFrame, label: Column, family: str) -> Column:
    """Fit a GLM and return its linear predictor as a Column, or 0 if ``examples`` is empty."""
    features = _build_features()
    bins = _weighted_bin_means(examples, {**features, "label": label})
    if bins.isEmpty():
        return F.lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        bins
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, maxIter=10, tol=1e-2
    ).fit(vectors)
    terms = zip(features.values(), model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature * coefficient for feature, coefficient in terms),
        F.lit(model.intercept),
    )


def forecast_views(
    readings: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> EvaluationResult:
    """Forecast the next day's view count with a linear model of log growth.

    Uses observations with positive views on both the current and the next day. Reports the mean
    absolute log error of the model and of a no-change baseline, which is also the forecast when
    there is no training data.
    """
    history = _build_history(readings)
    views = F.col("views")
    next_views = F.col("next_views")
    examples = history.filter((views > 0) & (next_views > 0))
    is_holdout = F.col("trending_date") >= get_cutoff_date(history, holdout_days)
    growth = _fit_glm(
        examples.filter(~is_holdout),
        _clip_growth(F.log(next_views / views)),
        "gaussian",
    )
    predicted_views = (views * F.exp(_clip_growth(growth))).alias("predicted_views")
    predictions = examples.filter(is_holdout).select(
        *VIDEO_DAY_KEY, views, next_views, predicted_views
    )
    metrics = predictions.agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(F.log(F.col("predicted_views") / next_views))).alias("error"),
        F.avg(F.abs(F.log(views / next_views))).alias("no_change_error"),
    ).first()
    log.info("view forecast: %s", metrics.asDict())
    return EvaluationResult(predictions, metrics.asDict())


def predict_exits(
    readings: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> EvaluationResult:
    """Predict the probability that a video stops trending the next day, using logistic regression.

    Uses observations for which the next day's feed was collected, and reports ROC AUC. With no
    training data, every probability is 0.5.
    """
    history = _build_history(readings)
    eligible_dates = collection_days(history).select(
        F.date_sub("trending_date", 1).alias("trending_date")
    )
    examples = history.join(eligible_dates, "trending_date")
    is_holdout = F.col("trending_date") >= get_cutoff_date(history, holdout_days)
    log_odds = _fit_glm(
        examples.filter(~is_holdout), F.col("exited").cast("double"), "binomial"
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("exit_probability")
    predictions = examples.filter(is_holdout).select(
        *VIDEO_DAY_KEY, "exited", probability
    )
    metrics = {
        "area_under_roc": area_under_roc(predictions, "exit_probability", "exited")
    }
    log.info("exit prediction: %s", metrics)
    return EvaluationResult(predictions, metrics)
