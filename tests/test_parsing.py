"""Test parsing of the feed's raw string fields. All malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tests import made_up
from trendmill.functions.dates import utc_date, utc_hour
from trendmill.functions.tags import split_tags

COUNTER_CASES = {
    "75": 75,
    "+75": 75,
    "0075": 75,
    " \t75\r\n": 75,
    "-1": -1,
    "-0": 0,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    "0" * 40 + "7": 7,
    **dict.fromkeys(
        ["2147483648", "9" * 40, "12,480", "~75", "7 5", "7.0", "7.", "1e3", "0x10"]
    ),
    **dict.fromkeys(
        ["+", "+-7", "", " ", "n/a", "７５", "٧٥", "\u00a075", "\x0075", "75L", None]
    ),
}
FLAG_CASES = {
    **dict.fromkeys(["True", "true", "TRUE", "t", "Yes", "y", "1", " True\n"], True),
    **dict.fromkeys(["False", "fAlSe", "F", "no", "N", "0", "\tFalse "], False),
    **dict.fromkeys(["unknown", "", "2", "01", "tr", "on", "yeſ", "\x01true", None]),
}
DATE_CASES = {
    "23.05.02": date(2023, 2, 5),
    "00.01.01": date(2000, 1, 1),
    "99.31.12": date(2099, 12, 31),
    "24.29.02": date(2024, 2, 29),
    **dict.fromkeys(
        ["23.29.02", "23.31.04", "23.00.01", "23.01.13", "23.5.2", "2023.05.02"]
    ),
    **dict.fromkeys(
        ["2023-02-05", " 23.05.02", "23.05.02\n", "23-05-02", "23.5 .02", "", None]
    ),
}
TIMESTAMP_CASES = {
    "2023-02-01T16:48:06.000Z": datetime(2023, 2, 1, 16, 48, 6, tzinfo=UTC),
    "1969-12-31T23:59:59.999Z": datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC),
    "1582-10-10T00:00:00.000Z": datetime(1582, 10, 10, tzinfo=UTC),
    **dict.fromkeys(
        ["2023-02-30T00:00:00.000Z", "2023-02-01T24:00:00.000Z", "unknown", None]
    ),
    **dict.fromkeys(
        ["2023-02-01T23:59:60.000Z", "2023-02-01T16:48:06Z", "2023-02-01 16:48:06"]
    ),
    **dict.fromkeys(["2023-02-01t16:48:06.000z", "2023-02-01T16:48:06.000+01:00", ""]),
}
SESSION_CONFIGS = [
    {},
    {"spark.sql.ansi.enabled": "false", "spark.sql.legacy.timeParserPolicy": "LEGACY"},
]


@pytest.mark.parametrize("session", SESSION_CONFIGS, ids=["default", "lenient"])
@pytest.mark.parametrize(
    "field, cases",
    [
        ("views", COUNTER_CASES),
        ("ratings_disabled", FLAG_CASES),
        ("trending_date", DATE_CASES),
        ("publish_time", TIMESTAMP_CASES),
    ],
    ids=["counter", "flag", "date", "instant"],
)
def test_parsing_is_strict_regardless_of_session_config(
    spark, settings, session, field, cases
):
    settings(session)
    parsed_df = made_up.readings(
        spark, [made_up.make_reading(**{field: text}) for text in cases]
    )
    assert dict(zip(cases, parsed_df.toArrow()[field].to_pylist())) == cases


def test_timestamp_date_and_hour_are_extracted_in_utc(spark):
    timestamps = ["2023-02-01T23:30:00.000Z", "1969-12-31T23:59:59.999Z"]
    parsed_df = made_up.readings(
        spark, [made_up.make_reading(publish_time=text) for text in timestamps]
    )
    actual = parsed_df.select(
        utc_date("publish_time"), utc_hour("publish_time")
    ).collect()
    assert actual == [(date(2023, 2, 1), 23), (date(1969, 12, 31), 23)]


def test_tags_are_unquoted_trimmed_lowercased_and_deduplicated(spark):
    cases = {
        'Cat|"cat"|" Two Words "||""|ÉMILE': ["cat", "two words", "émile"],
        '"a|b"|say "hi"': ["a", "b", "say hi"],
        "\ttab|[none]": ["\ttab", "[none]"],
        "": [],
        "[none]": None,
        None: None,
    }
    parsed_df = made_up.readings(
        spark, [made_up.make_reading(tags=text) for text in cases]
    )
    assert [tags for (tags,) in parsed_df.select(split_tags()).collect()] == list(
        cases.values()
    )
