"""Category analytics: totals, view shares and top channels.

Aggregations group by the exact ``category_id``, because two ids can share a title. Titles are
joined onto the much smaller aggregated result afterwards (``with_category``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.dates import previous_month_value, month_label, year_and_month
from trendmill.operators.distribution import with_running_total
from trendmill.operators.joins import null_safe_join
from trendmill.operators.ranking import top_ranked
from trendmill.operators.rollups import TOTAL_COLUMNS, rollup, with_total_ratio
from trendmill.operators.snapshots import latest_readings
from trendmill.sources.scratch import materialize


def compute_monthly_shares(readings: DataFrame) -> DataFrame:
    """Compute each category's share of monthly views, along with its previous month's share."""
    monthly = latest_readings(readings, "month").withColumns(year_and_month())
    group_cols = ["year", "month", "category_id"]
    month_views = F.sum("total_views").over(Window.partitionBy("year", "month"))
    shares = rollup(monthly, group_cols).select(
        *group_cols,
        "total_videos",
        "total_views",
        F.try_divide("total_views", month_views).alias("view_share"),
    )
    return shares.withColumn(
        "previous_share", previous_month_value("view_share", ["category_id"])
    )


def compute_period_totals(readings: DataFrame) -> DataFrame:
    """Compute overall, yearly and monthly category totals, with a subtotal row per period.

    Counters are cumulative, so monthly totals do not sum to yearly totals: each grain aggregates
    its own snapshot. All three come from the monthly snapshot, with flags for the coarser grains.
    """
    grain_flags = {"ends_year": "year", "ends_feed": "overall"}
    monthly = latest_readings(readings, "month", grain_flags).withColumn(
        "month", month_label()
    )
    period_exprs = {
        "overall": F.when(F.col("ends_feed"), "all"),
        "year": F.when(F.col("ends_year"), F.substring("month", 1, 4)),
        "month": F.col("month"),
    }
    partial_totals = (
        rollup(monthly, ["category_id", "month", *grain_flags])
        .withColumns(period_exprs)
        .unpivot(["category_id", *TOTAL_COLUMNS], list(period_exprs), "grain", "period")
        .filter(F.col("period").isNotNull())
    )
    period_cols = ["grain", "period"]
    totals = partial_totals.groupingSets(
        [[*period_cols, "category_id"], period_cols], *period_cols, "category_id"
    ).agg(
        (F.grouping("category_id") == 1).alias("all_categories"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    )
    return with_total_ratio(
        totals.select(*period_cols, "all_categories", "category_id", *TOTAL_COLUMNS)
    )


def rank_top_channels(readings: DataFrame) -> DataFrame:
    """Return the top three channels by views per category and year, with their view shares."""
    group_cols = ["category_id", "year"]
    channels = materialize(
        latest_readings(readings, "year")
        .groupBy("category_id", F.year("trending_date").alias("year"), "channel_title")
        .agg(
            F.count("views").alias("total_videos"), F.sum("views").alias("total_views")
        )
        .filter(F.col("total_videos") > 0),
        "category-channels",
    )
    totals = channels.groupBy(*group_cols).agg(
        F.sum("total_views").alias("group_views")
    )
    return null_safe_join(
        top_ranked(channels, ["total_views"], group_cols), totals, group_cols
    ).select(
        *group_cols,
        "channel_title",
        "place",
        "total_videos",
        "total_views",
        F.try_divide("total_views", "group_views").alias("view_share"),
    )


def compute_view_concentration(readings: DataFrame) -> DataFrame:
    """Measure the concentration of positive view counts across channels per category and year.

    ``leader_share`` is the largest channel's share. ``effective_channels`` is the inverse
    Herfindahl index: the number of equal-sized channels with the same concentration. ``gini``
    ranges from 0 (all channels are equal) towards 1 (one channel has all the views).
    """
    group_cols = ["category_id", "year"]
    view_histogram = (
        latest_readings(readings, "year")
        .filter(F.col("views") > 0)
        .groupBy("category_id", F.year("trending_date").alias("year"), "channel_title")
        .agg(F.sum("views").alias("views"))
        .groupBy(*group_cols, "views")
        .agg(F.count("*").alias("equal"))
    )
    views = F.col("views").cast("double")
    freq = F.col("equal")
    total_views = F.sum(views * freq)
    gini_weight = 2 * F.col("before") + freq - F.col("total")
    return (
        with_running_total(view_histogram, group_cols, ["views"], "equal")
        .groupBy(*group_cols)
        .agg(
            F.sum(freq).alias("channels"),
            F.sum(F.col("views") * freq).alias("total_views"),
            (F.max(views) / total_views).alias("leader_share"),
            (total_views * total_views / F.sum(views * views * freq)).alias(
                "effective_channels"
            ),
            (F.sum(views * freq * gini_weight) / (total_views * F.sum(freq))).alias(
                "gini"
            ),
        )
    )


def summarize_flags(readings: DataFrame) -> DataFrame:
    """Count each category's videos by comment/rating flags and sum views excluded from rankings."""
    no_comments = F.col("comments_disabled")
    no_ratings = F.col("ratings_disabled")
    flag_conditions = {
        "both_enabled": ~no_comments & ~no_ratings,
        "only_comments_disabled": no_comments & ~no_ratings,
        "only_ratings_disabled": ~no_comments & no_ratings,
        "both_disabled": no_comments & no_ratings,
        "flag_unknown": no_comments.isNull() | no_ratings.isNull(),
    }
    excluded_views = {
        "views_outside_comment_lists": F.when(
            ~no_comments.eqNullSafe(False), F.col("views")
        ),
        "views_outside_rating_lists": F.when(
            ~no_ratings.eqNullSafe(False), F.col("views")
        ),
    }
    return (
        latest_readings(readings)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("total_videos"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in flag_conditions.items()
            ),
            *(
                F.coalesce(F.sum(views), F.lit(0)).alias(name)
                for name, views in excluded_views.items()
            ),
        )
    )
