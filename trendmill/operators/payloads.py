"""Strict parsing of the JSON payloads of topic messages."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmill.schemas import string_fields

_SENTINEL_FIELD = "_payload_seal"
_CORRUPT_RECORD_COLUMN = "_payload_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_CLOSING_BRACE_PATTERN = r"\}[ \t\r\n]*\z"
_EMPTY_OBJECT_PATTERN = r"^\s*\{\s*\}"
# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def with_payload_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``fields`` from ``payload`` into string columns, and add a ``readable`` flag.

    A payload is readable if it is exactly one complete JSON object. Missing and null fields become
    null, and non-string values are returned as compact JSON.

    ``from_json`` stops at the end of the first object and ignores trailing content. To detect that,
    a sentinel field is inserted before the payload's last brace: the parser reaches it only if that
    brace closes the first object. ``from_json`` also loses numeric precision, so numbers are quoted
    and wrapped in markers that are stripped after parsing.
    """
    marker = uuid.uuid4().hex

    def strip_markers(value: Column) -> Column:
        restored = F.regexp_replace(value, f'"?<{marker}|{marker}>"?', "")
        return F.when(value.contains(marker), restored).otherwise(value)

    sentinel = F.xxhash64("payload").cast("string")
    comma = F.when(F.col("payload").rlike(_EMPTY_OBJECT_PATTERN), "").otherwise(",")
    sentinel_suffix = F.concat(
        comma, F.lit(f'"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}')
    )
    marked_payload = F.regexp_replace(
        "payload", _NEXT_NUMBER_PATTERN, f'$1"<{marker}$2\\{marker}>"'
    )
    payload_with_sentinel = F.regexp_replace(
        marked_payload, F.lit(_CLOSING_BRACE_PATTERN), sentinel_suffix
    )
    schema = StructType(
        string_fields([*fields, _SENTINEL_FIELD, _CORRUPT_RECORD_COLUMN])
    )
    parsed = F.col("_parsed")
    return (
        records.withColumn(
            "_parsed", F.from_json(payload_with_sentinel, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumns({name: strip_markers(parsed[name]) for name in fields})
        .withColumn(
            "readable",
            parsed[_SENTINEL_FIELD].eqNullSafe(sentinel)
            & parsed[_CORRUPT_RECORD_COLUMN].isNull(),
        )
        .drop("_parsed")
    )
