"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def month_label(date_col: str = "trending_date") -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)


def year_and_month(date_col: str = "trending_date") -> dict[str, Column]:
    """Return the ``year`` and ``month`` (1 to 12) of a date column, for use in ``withColumns``."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def previous_month_value(value_col: str, key_cols: Sequence[str]) -> Column:
    """Return each key's value for the previous calendar month.

    Expects one row per key, ``year`` and ``month``.
    """
    month_window = Window.partitionBy(*key_cols).orderBy(
        F.col("year") * 12 + F.col("month")
    )
    return F.max(value_col).over(month_window.rangeBetween(-1, -1))
