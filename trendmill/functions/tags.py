"""Parsing for the feed's pipe-delimited tags, such as ``a|"b"|"c"``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TAGS = "[none]"


def split_tags() -> Column:
    """Split ``tags`` into distinct, unquoted, trimmed, lowercase tags.

    Returns null if ``tags`` is null or ``NO_TAGS``.
    """
    raw_tags = F.col("tags")
    tags = F.split(F.lower(F.replace(raw_tags, F.lit('"'))), r"\|")
    trimmed_tags = F.transform(tags, lambda tag: F.trim(tag))
    return F.when(
        raw_tags != NO_TAGS, F.array_distinct(F.array_remove(trimmed_tags, ""))
    )
