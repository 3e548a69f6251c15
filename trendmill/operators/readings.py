"""Parse raw feed strings into typed readings and apply row-level rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.metrics import COMMENTS_CRITERION, LIKES_CRITERION, per_view
from trendmill.functions.parsing import typed
from trendmill.schemas import READING_COLUMNS

# Id values that do not identify a video. "#NAME?" is a spreadsheet formula error.
PLACEHOLDER_IDS = ("", "#NAME?")


def parse_readings(
    raw: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Select the ``keep`` columns unchanged, then the parsed ``fields``. No rows are dropped."""
    return raw.select(*keep, *map(typed, fields))


def has_valid_video_id() -> Column:
    """Check that ``video_id`` is neither null nor a placeholder. The result is never null."""
    return F.col("video_id").isNotNull() & ~F.col("video_id").isin(*PLACEHOLDER_IDS)


def has_valid_id_and_date() -> Column:
    """Check that a reading has a valid ``video_id`` and a non-null ``trending_date``."""
    return has_valid_video_id() & F.col("trending_date").isNotNull()


def engaged_readings(readings: DataFrame) -> DataFrame:
    """Return one row per reading and engagement ``criterion`` it meets, with its ``ratio``."""
    criterion_results = [
        F.struct(
            F.lit(rule.name).alias("criterion"),
            F.when(~F.col(rule.disabled_flag), per_view(rule.counter)).alias("ratio"),
            F.lit(rule.minimum).alias("minimum"),
        )
        for rule in (COMMENTS_CRITERION, LIKES_CRITERION)
    ]
    exploded = readings.select("*", F.inline(F.array(*criterion_results)))
    return exploded.filter(F.col("ratio") >= F.col("minimum")).drop("minimum")
