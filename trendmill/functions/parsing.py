"""Strict parsers for the feed's string columns. Malformed values become null and never fail a job.

Each parser validates the format, because Spark's casts accept more than the feed allows
(``2023-2-1`` as a date, control characters around a number). Common values take a fast path that
skips the regex. Results do not depend on the session's time zone, ANSI mode or date parser policy.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.schemas import COUNTERS, FLAGS

# Accepted formats. In Java regexes \s and \d are ASCII only, and \z is the very end of the input.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
TRUE_PATTERN = r"(?i)^\s*(true|t|yes|y|1)\s*\z"
FALSE_PATTERN = r"(?i)^\s*(false|f|no|n|0)\s*\z"
YEAR_DAY_MONTH_PATTERN = r"^\d\d\.\d\d\.\d\d\z"
UTC_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
)


def parse_counter(text: Column) -> Column:
    """Parse a 32-bit integer, allowing an optional sign and surrounding whitespace."""
    number = text.try_cast("int")
    is_canonical = number.cast("string") == text
    return F.when(is_canonical | text.rlike(INTEGER_PATTERN), number)


def parse_flag(text: Column) -> Column:
    """Parse ``true/t/yes/y/1`` or ``false/f/no/n/0``, ignoring case and surrounding whitespace."""
    is_false = (text == "False") | text.rlike(FALSE_PATTERN)
    return F.when(is_false, False).when(text.rlike(TRUE_PATTERN), True)


def parse_trending_date(text: Column) -> Column:
    """Parse a ``yy.dd.MM`` (year, day, month) date in the years 2000 to 2099.

    The two-digit year limits the feed to 36,525 dates, so a window or an array over one video's
    *distinct* dates stays bounded no matter how many rows the video has.
    """
    year, day, month = (F.substring(text, start, 2) for start in (1, 4, 7))
    iso_text = F.concat(F.lit("20"), year, F.lit("-"), month, F.lit("-"), day)
    return F.when(text.rlike(YEAR_DAY_MONTH_PATTERN), iso_text.try_cast("date"))


def parse_publish_time(text: Column) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-ddTHH:mm:ss.SSSZ`` format."""
    return F.when(text.rlike(UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


PARSERS = {
    "trending_date": parse_trending_date,
    "publish_time": parse_publish_time,
    **dict.fromkeys(COUNTERS, parse_counter),
    **dict.fromkeys(FLAGS, parse_flag),
}


@cache
def typed(name: str) -> Column:
    """Parse the raw feed column ``name`` into its target type. String columns are unchanged."""
    return PARSERS[name](F.col(name)).alias(name) if name in PARSERS else F.col(name)
