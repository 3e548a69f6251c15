"""All credentials in this file are fake test values."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from trendmill.llm import queries
from trendmill.llm.secrets import DEFAULT_RULES, GENERIC_RULES, SecretRule, SecretLedger

HEX_DIGITS = "0123456789abcdef"


@pytest.fixture
def ledger(spark, tmp_path):
    return lambda rules=DEFAULT_RULES: SecretLedger(
        spark, str(tmp_path / "ledger"), rules
    )


def findings(df) -> list[list[tuple]]:
    return [
        list(map(tuple, row.findings))
        for _, row in sorted(collect_by_doc_id(df).items())
    ]


def test_secrets_job_matches_brute_force_without_python_udfs(spark, corpus):
    result_df = queries.secret_findings(spark, corpus)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    rows = collect_by_doc_id(result_df)
    assert any(row.n_assign for row in rows.values())
    for doc in made_up.table(corpus, "documents"):
        expected = brute_force.generic_secrets(doc["text"])
        spans = [":".join(map(str, finding)) for finding in expected]
        counts = Counter(kind for kind, _, _ in expected)
        row = rows.pop(doc["doc_id"])
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == brute_force.sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
    assert not rows


def test_scan_matches_brute_force_on_random_edge_case_and_long_texts(
    spark, rng, ledger
):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["Z" * 7, HEX_DIGITS[:8], HEX_DIGITS[:8], "passwd=", "x" * 6]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: value1234567890",
        HEX_DIGITS,
        f"é {HEX_DIGITS} " * 20_000,
    ]
    actual = findings(ledger(GENERIC_RULES).scan(documents(spark, texts)))
    assert actual == list(map(brute_force.generic_secrets, texts))


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, ledger):
    pin_rule = SecretRule("pin", r"\d{4}")
    updated_pin_rule = SecretRule("pin", r"\d{6}")
    word_rule = SecretRule("word", "hush")
    history = [
        ("a", 1, "1234 hush"),
        ("b", 1, "1234 hush"),
        ("a", 2, "clean"),
        (None, None, None),
    ]
    schema = "path string, revision int, text string"
    initial_df = spark.createDataFrame(history, schema)
    updated_df = spark.createDataFrame(
        [*history, ("c", 3, "1234 hush"), ("c", 4, "654321")], schema
    )

    assert ledger([pin_rule, word_rule]).update(initial_df) == 3 * 2
    assert ledger([word_rule, pin_rule]).update(initial_df) == 0
    assert ledger([pin_rule, word_rule]).update(updated_df) == 1 * 2
    assert ledger([updated_pin_rule, word_rule]).update(updated_df) == 4 * 1
    scanned_rows = ledger([updated_pin_rule, word_rule]).scan(updated_df).collect()
    assert ledger().table.version() == 3
    assert {
        (row.path, row.revision): list(map(tuple, row.findings)) for row in scanned_rows
    } == {
        ("a", 1): [("word", 5, 9)],
        ("b", 1): [("word", 5, 9)],
        ("c", 3): [("word", 5, 9)],
        ("c", 4): [("pin", 0, 6)],
        ("a", 2): [],
        (None, None): [],
    }


def test_retrying_interrupted_scan_does_not_duplicate_findings(
    spark, ledger, interruptions
):
    docs = documents(spark, [HEX_DIGITS])
    assert findings(interruptions.retry(lambda: ledger().scan(docs))) == [
        [("hex", 0, 16)]
    ]


def test_redacts_with_null_ids_duplicate_rows_and_column_name_collisions(spark, ledger):
    cases = {
        f'😀 token = "{HEX_DIGITS}" é': '😀 token = "[SECRET]" é',
        f"{HEX_DIGITS} and secret:xx{HEX_DIGITS}yy{HEX_DIGITS}zz": "[SECRET] and secret:[SECRET]",
        f"AKIA{'Q' * 16}{'f' * 16}": "[SECRET]",
        f"use ghp_{'x' * 36} or xoxb-{'y' * 12}.": "use [SECRET] or [SECRET].",
        f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9} ok": "[SECRET] ok",
        "db://user:madeup@host.invalid/x": "db://user:[SECRET]@host.invalid/x",
        f"-----BEGIN PRIVATE KEY-----\n{'Z' * 40}\n--": "-----BEGIN PRIVATE KEY-----[SECRET]--",
        f"{HEX_DIGITS} " * 20_000: "[SECRET] " * 20_000,
        "token = short": "token = short",
        "": "",
        None: None,
    }
    docs = documents(spark, [(None, text) for text in [*cases, *cases]])
    docs = docs.withColumn("n_chars", F.length("text"))
    docs = made_up.with_extra_columns(docs, "blob findings version")
    redacted_df = ledger().redact(docs)
    assert redacted_df.columns == docs.columns
    assert Counter(
        (row.text, row.n_chars, row.blob) for row in redacted_df.collect()
    ) == Counter(
        (text, None if text is None else len(text), "mine")
        for text in 2 * [*cases.values()]
    )
    rescanned_rows = ledger().scan(redacted_df).collect()
    assert {(len(row.findings), row.version) for row in rescanned_rows} == {(0, "mine")}


def test_empty_input_does_not_modify_ledger(spark, ledger):
    empty_df = documents(spark, [])
    assert (
        ledger().scan(empty_df).collect() == ledger().redact(empty_df).collect() == []
    )
    assert ledger().table.version() == 0
