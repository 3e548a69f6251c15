import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
)
from trendmill.llm import queries
from trendmill.llm.arrays import Texts
from trendmill.llm.cross_parsing import SuffixAutomaton
from trendmill.llm.language import LanguageModel
from trendmill.llm.training import Sample, sample_by_label

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "да не ко ли ра"}
SCHEMA = "doc_id long, text string, lang string"


def count_phrases(text: str, reference: str) -> int:
    count = start = 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text) and text[start : start + length + 1] in reference
        ):
            length += 1
        count, start = count + 1, start + length
    return count


def test_automaton_phrase_counts_match_naive_search(rng):
    for alphabet in ("ab", "abcdef"):
        reference = "".join(rng.choices(alphabet, k=1500)) + "a" * 37
        texts = [
            "".join(rng.choices(alphabet + "z", k=rng.randint(0, 1200)))
            for _ in range(30)
        ]
        texts += [
            "",
            reference,
            reference[200:] + reference[:900],
            "a" * 3000,
            "",
            "z",
            "ab" * 900,
        ]
        counts = SuffixAutomaton(reference.encode()).count_phrases(
            Texts.of(pa.array(texts))
        )
        assert counts.tolist() == [count_phrases(text, reference) for text in texts]


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    rows = collect_by_doc_id(queries.languages(spark, corpus))
    docs = made_up.table(corpus, "documents")
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows.values())
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in rows.items() if row.held_out
    }
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.98
    )


def test_handles_rare_languages_and_edge_case_rows(spark, rng):
    def make_text(language: str, n_words: int) -> str:
        return make_random_text(rng, n_words, syllables=SYLLABLES[language])

    languages = ["aa"] * 500 + ["bb"] * 5 + ["cc"]
    rows = [
        (i, make_text(language, 100), language) for i, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (900, None, "dd"),
        (901, "...", "ee"),
        (902, "ka", None),
        (None, "x", "ff"),
    ]
    model = LanguageModel.fit(
        spark.createDataFrame(rows, SCHEMA), language_bytes=9000, max_rows=60
    )
    assert list(model.automata) == list(SYLLABLES) and model.automata["aa"].size == 9000

    texts = [
        make_text("aa", 8),
        make_text("bb", 8).upper().replace(" ", " | "),
        make_text("cc", 3).upper(),
    ]
    texts += [
        make_text("aa", 20_000) + " " + make_text("bb", 200_000),
        *EDGE_CASE_TEXTS,
        (None, texts[0]),
    ]
    predictions = collect_by_doc_id(
        model.identify(
            made_up.with_extra_columns(documents(spark, texts), "lang score")
        )
    )
    assert [predictions[i].lang_pred for i in range(4)] == ["aa", "bb", "cc", "bb"]
    for row in predictions.values():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert {row.lang_pred != "und", row.score > 0, row.entropy is not None} == {
            has_letter
        }
    assert predictions[None][1:] == predictions[0][1:] and predictions[0].lang == "mine"


def test_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(
        spark.createDataFrame([(0, "ka", "zz"), (1, "ka", "yy")], SCHEMA)
    )
    (row,) = model.identify(documents(spark, ["ka"])).collect()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_empty_tables(spark):
    model = LanguageModel.fit(spark.createDataFrame([], SCHEMA))
    assert [
        row.lang_pred for row in model.identify(documents(spark, ["ka"])).collect()
    ] == ["und"]
    assert model.identify(documents(spark, [])).collect() == []


def test_sampling_respects_limits_and_is_independent_of_row_order(spark, rng):
    docs = documents(
        spark, [make_random_text(rng, 20) for _ in range(1000)] + [(3, "copy")] * 500
    )
    labels = docs.select("doc_id", (F.col("doc_id") % 20 == 0).alias("rare"))
    row_limited = Sample.of(
        sample_by_label(docs, labels, "rare", 60, 1 << 20).toArrow()
    )
    assert len(row_limited.texts) == 60 and 20 <= row_limited.labels.sum() <= 40
    assert round(row_limited.weights.sum()) == 1000
    shuffled = docs.repartition(5), labels.repartition(7)
    byte_limited = Sample.of(
        sample_by_label(*shuffled, "rare", max_rows=60, max_bytes=2000).toArrow()
    )
    assert 1700 < len(Texts.of(byte_limited.texts).data) <= 2000
    assert set(byte_limited.texts.to_pylist()) <= set(row_limited.texts.to_pylist())
