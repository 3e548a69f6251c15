"""Tests for parsing CSV files and JSON payloads. All malformed inputs are synthetic."""

import random

from tests import made_up
from trendmill.operators.payloads import with_payload_fields


def make_spool_files_df(spark, texts: list[str]):
    rows = [
        made_up.make_spool_file(i, "videos_.csv", text) for i, text in enumerate(texts)
    ]
    return made_up.make_df(spark, "spool_files", rows)


def test_payload_must_be_exactly_one_json_object(spark):
    valid_cases = {
        '{"views": "\\u00e9 \\"x\\" \\\\ $1"}': 'é "x" \\ $1',
        ' {"other": {"views": "1"}, "views": ""}\n': "",
        '{"views": null}': None,
        '{"Views": "1"}': None,
        "{ }": None,
        '{"views": 12}': "12",
        '{"views": true}': "true",
        '{"x": -1, "views": 12345678901234567890.120 }': "12345678901234567890.120",
        '{"views": [1e999, -0, {"7\\"": 0.50}, "3"]}': '[1e999,-0,{"7\\"":0.50},"3"]',
        '{"views": [1, {"a": "}"} ]}': '[1,{"a":"}"}]',
    }
    invalid_cases = [
        *[None, "", " ", "null", "7", '"text"', '[{"views": "1"}]'],
        *['{"views": "1"', '{"views": "}', '{"views": 01}', '{"views": 1.}', "{1: 2}"],
        *[
            '{"views": "1"} x',
            '{"views": "1"}{"views": "2"}',
            '{"views": "1"}}',
            '{"a": {"b": 1}',
        ],
        *[
            "{'views': '1'}",
            '{views: "1"}',
            '{"views": "1",}',
            '{"views": NaN}',
            "{}{}",
            "{,}",
        ],
    ]
    records = [
        made_up.make_topic_record(n, text)
        for n, text in enumerate([*valid_cases, *invalid_cases])
    ]
    parsed = with_payload_fields(
        made_up.make_df(spark, "topic_records", records), ["views"]
    )
    assert {
        row.payload: row.views for row in parsed.filter("readable").collect()
    } == valid_cases
    assert parsed.filter("NOT readable").count() == len(invalid_cases)
