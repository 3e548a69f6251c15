"""Enrich rows with category titles from the lookup table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.schemas import LOOKUP_FIELDS

log = logging.getLogger(__name__)

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


class DuplicateCategoryError(ValueError):
    """Raised when the lookup has a duplicate id, which would multiply feed rows in a join."""


def prepare_lookup(
    lookup: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Verify that ids are unique, and add a broadcast hint if the lookup is small enough.

    A larger lookup uses a shuffle join, where AQE splits the skewed categories.
    """
    row_bytes = F.octet_length(F.concat_ws("", *LOOKUP_FIELDS)) + _ROW_OVERHEAD_BYTES
    row_count, size_bytes, duplicate_id = (
        lookup.groupBy("category_id")
        .agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("size"))
        .agg(
            F.sum("rows"),
            F.sum("size"),
            F.min(F.when(F.col("rows") > 1, F.col("category_id"))),
        )
        .first()
    )
    if duplicate_id is not None:
        raise DuplicateCategoryError(
            f"category id {duplicate_id!r} is listed more than once"
        )
    log.info("category lookup: %d rows", row_count or 0)
    titles = lookup.select(*LOOKUP_FIELDS)
    return F.broadcast(titles) if (size_bytes or 0) <= broadcast_limit else titles


def with_category(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``category`` title after ``category_id``; null if the id is not in the lookup."""
    columns = list(df.columns)
    columns.insert(columns.index("category_id") + 1, "category")
    return df.join(lookup, "category_id", "left").select(*columns)
