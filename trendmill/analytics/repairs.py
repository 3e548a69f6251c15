"""Repairs for readings that fail validation. No values are imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.operators import validation
from trendmill.operators.joins import null_safe_join
from trendmill.operators.readings import has_valid_video_id
from trendmill.schemas import COUNTERS

# Patterns for alternative formats, with replacements that normalize them to the feed's format.
_ISO_DATE = (r"^20(\d\d)-(\d\d)-(\d\d)\z", "$1.$3.$2")
_PLAIN_TIMESTAMP = (r"^(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)\z", "$1T$2.000Z")
_PADDED_ID = (r"^ *0*(\d+) *\z", "$1")
_GROUPED_DIGITS = r"^\d{1,3}(,\d{3}){1,3}\z"

FINGERPRINT_COLUMNS = ("channel_title", "publish_time")
SURROGATE_PREFIX = "lost-"


def _strip_thousands_separators(counter: str) -> Column:
    raw_value = F.col(counter)
    return F.when(
        raw_value.rlike(_GROUPED_DIGITS), F.replace(raw_value, F.lit(","))
    ).otherwise(raw_value)


def repair_quarantined_rows(
    quarantined_rows: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Normalize quarantined rows to the feed's format and return those that then pass validation.

    Handles ISO dates, timestamps without ``T`` and ``Z``, counters with thousands separators, and
    unmatched category ids with padding or leading zeros. Returns typed readings with category
    titles and a ``repaired`` column listing the checks each row originally failed.
    """
    is_unknown_category = validation.has_failed_check("category")
    unpadded_id = F.regexp_replace("category_id", *_PADDED_ID)
    normalized = quarantined_rows.withColumns(
        {
            "trending_date": F.regexp_replace("trending_date", *_ISO_DATE),
            "publish_time": F.regexp_replace("publish_time", *_PLAIN_TIMESTAMP),
            "category_id": F.when(is_unknown_category, unpadded_id).otherwise(
                F.col("category_id")
            ),
            **{counter: _strip_thousands_separators(counter) for counter in COUNTERS},
            "repaired": F.col("reasons"),
        }
    )
    validated = validation.validate_readings(normalized, lookup, keep=["repaired"])
    return validation.select_valid_rows(validated, keep=["repaired"])


def recover_ids(readings: DataFrame) -> DataFrame:
    """Return readings with an invalid video id, adding ``recovered_id`` and ``basis`` columns.

    Corrupt ids collide across videos, so snapshot deduplication keeps only the last of them.
    A channel rarely publishes twice at the same timestamp, so channel and publish time serve as
    a fingerprint for the video. ``basis`` is one of:

    * ``matched``: exactly one known video has this fingerprint, so its id is used;
    * ``surrogate``: no video matches, so a deterministic id is derived from the fingerprint;
    * ``ambiguous``: multiple videos match, so the id is null;
    * ``unknown``: the channel or publish time is missing, so the id is null.
    """
    has_fingerprint = (F.col("channel_title") != "") & F.col("publish_time").isNotNull()
    id_lookup = (
        readings.filter(has_valid_video_id())
        .select(*FINGERPRINT_COLUMNS, "video_id")
        .distinct()
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("video_id").alias("known_id"), F.count("*").alias("known_videos"))
    )
    match_status = (
        F.when(~has_fingerprint.eqNullSafe(True), "unknown")
        .when(F.col("known_videos") == 1, "matched")
        .when(F.col("known_videos") > 1, "ambiguous")
        .otherwise("surrogate")
    )
    fingerprint_hash = F.md5(
        F.concat_ws("|", F.unix_micros("publish_time"), "channel_title")
    )
    recovered_id = F.when(match_status == "matched", F.col("known_id")).when(
        match_status == "surrogate", F.concat(F.lit(SURROGATE_PREFIX), fingerprint_hash)
    )
    invalid_id_rows = null_safe_join(
        readings.filter(~has_valid_video_id()), id_lookup, FINGERPRINT_COLUMNS
    )
    return invalid_id_rows.select(
        *readings.columns,
        recovered_id.alias("recovered_id"),
        match_status.alias("basis")
    )
