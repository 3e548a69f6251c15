"""Engagement metrics for parsed feed readings."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.functions.dates import utc_date


@dataclass(frozen=True)
class EngagementCriterion:
    """Threshold for classifying a video as engaged.

    A video qualifies when ``counter`` per view is at least ``minimum`` and the feature is enabled.
    """

    name: str
    counter: str
    disabled_flag: str
    minimum: float


# Five comments per thousand views, and four likes per hundred views.
COMMENTS_CRITERION = EngagementCriterion(
    "comments", "comment_count", "comments_disabled", 0.005
)
LIKES_CRITERION = EngagementCriterion("likes", "likes", "ratings_disabled", 0.04)


def _ratio(numerator: Column, denominator: Column) -> Column:
    """Divide using a single-precision numerator, as the published ratios require.

    Returns null if the denominator is zero.
    """
    # Without the multiplication Spark would collapse the two casts and skip the precision loss.
    float_numerator = numerator.cast("float") * F.lit(1).cast("float")
    return F.try_divide(float_numerator.cast("double"), denominator)


def user_interaction() -> Column:
    """Sum views, likes, dislikes and comments as a long. Returns null if any of them is null."""
    return (
        F.col("views").cast("long")
        + F.col("likes")
        + F.col("dislikes")
        + F.col("comment_count")
    )


def like_dislike_ratio(
    likes_col: str = "likes", dislikes_col: str = "dislikes"
) -> Column:
    """Return net approval from -1 (only dislikes) to 1 (only likes).

    Returns 0 if there are no votes or either count is null.
    """
    likes = F.col(likes_col).cast("long")
    dislikes = F.col(dislikes_col)
    total_votes = likes + dislikes
    return F.when(total_votes > 0, _ratio(likes - dislikes, total_votes)).otherwise(0.0)


def wilson_lower_bound(positive_col: str, negative_col: str, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of positive votes.

    The default ``z`` gives 95% confidence. Both counts must be non-negative. Returns null if
    there are no votes.
    """
    positive = F.col(positive_col).cast("double")
    negative = F.col(negative_col)
    total_votes = positive + negative
    margin = z * F.sqrt(F.try_divide(positive * negative, total_votes) + z * z / 4)
    # Equivalent to the usual form that subtracts the margin, but exactly 0 with no positive votes.
    return F.try_divide(
        positive * positive, total_votes * (positive + z * z / 2 + margin)
    )


def per_view(counter_col: str) -> Column:
    """Divide a counter by the view count. Returns null if views is zero or null."""
    return _ratio(F.col(counter_col), F.col("views"))


def days_since_publishing() -> Column:
    """Return calendar days from the UTC publish date to the trending date. May be negative."""
    return F.datediff("trending_date", utc_date("publish_time"))


@cache
def engagement_metrics() -> Mapping[str, Column]:
    """Return the five engagement metric expressions, keyed by column name."""
    return {
        "user_interaction": user_interaction(),
        "like_dislike_ratio": like_dislike_ratio(),
        "comment_view_ratio": per_view("comment_count"),
        "like_view_ratio": per_view("likes"),
        "avg_daily_views": F.try_divide("views", days_since_publishing()),
    }
