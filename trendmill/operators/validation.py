"""The six data quality checks that a valid reading must pass."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.parsing import PARSERS, typed
from trendmill.operators.readings import has_valid_video_id
from trendmill.schemas import COUNTERS, FEED_FIELDS, FLAGS, ENRICHED_READING_COLUMNS

CHECKS = ("video_id", "trending_date", "publish_time", "counter", "flag", "category")
QUARANTINE_COLUMNS = (*FEED_FIELDS, "reasons")


def _all_true(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions).eqNullSafe(True)


def _typed_column(field: str) -> Column:
    return F.col(f"typed_{field}" if field in PARSERS else field)


def validate_readings(
    raw: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Run all checks and return the raw and typed feed fields, ``category`` and ``reasons``.

    ``reasons`` is a comma-separated list of failed checks, empty for a valid row. Fields are parsed
    before the lookup join, so a later filter on ``reasons`` does not parse them again.
    """
    conditions = {
        "video_id": has_valid_video_id(),
        "trending_date": _typed_column("trending_date").isNotNull(),
        "publish_time": _typed_column("publish_time").isNotNull(),
        "counter": _all_true(_typed_column(counter) >= 0 for counter in COUNTERS),
        "flag": _all_true(_typed_column(flag).isNotNull() for flag in FLAGS),
        "category": F.col("listed").isNotNull(),
    }
    reasons = F.concat_ws(",", *(F.when(~conditions[check], check) for check in CHECKS))
    typed_cols = (typed(field).alias(f"typed_{field}") for field in PARSERS)
    return (
        raw.select(*FEED_FIELDS, *keep, *typed_cols)
        .join(lookup.withColumn("listed", F.lit(True)), "category_id", "left")
        .withColumn("reasons", reasons)
    )


def select_valid_rows(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the rows that passed every check, with typed columns and the category title."""
    valid_rows = validated.filter(F.col("reasons") == "")
    return valid_rows.select(
        *(_typed_column(field).alias(field) for field in ENRICHED_READING_COLUMNS),
        *keep,
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed any check, as raw strings so that they can be repaired."""
    return validated.filter(F.col("reasons") != "").select(*QUARANTINE_COLUMNS)


def has_failed_check(check: str) -> Column:
    """Return whether ``check`` is among the ``reasons`` of a validated or rejected row."""
    return F.find_in_set(F.lit(check), "reasons") > 0
