import pyarrow as pa
import pytest

from tests.llm import brute_force, made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
)
from trendmill.llm import decontamination, queries
from trendmill.llm.arrays import Texts
from trendmill.llm.decontamination import drop_contaminated, find_contamination


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_job_matches_brute_force(spark, corpus):
    docs = made_up.table(corpus, "documents")
    items = [
        (row["item_id"], row["text"]) for row in made_up.table(corpus, "benchmark")
    ]
    results = brute_force.compute_contamination([doc["text"] for doc in docs], items)
    digests = [
        brute_force.sha256(",".join(sorted(map(str, ids)))) for _, _, ids in results
    ]
    expected = [
        (doc["doc_id"], n_words, n_matched, len(ids), digest, n_matched > 0)
        for doc, (n_words, n_matched, ids), digest in zip(docs, results, digests)
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_overlap(spark, corpus).collect()
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1200])
def test_matches_overlapping_and_short_ngrams_with_small_vocabulary(
    spark, rng, shard_bytes
):
    def make_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "\n", "_"], k=n_words)
        return "".join(rng.choice("aAbé") + separator for separator in separators)

    items = [(i, make_text(rng.choice([5, 7, 9, 10, 11, 30]))) for i in range(25)]
    items += [
        (3, make_text(6)),
        (None, make_text(5)),
        (40, None),
        (41, "?!"),
        (42, "X"),
        (43, "12-34"),
    ]
    items += [items[0], (44, items[0][1])]
    texts = [make_text(rng.randint(0, 700)) for _ in range(40)] + [
        make_text(100_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [text for _, text in items]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), 10, shard_bytes
    )
    actual = [
        (r.n_words, r.n_hit, set(r["items"]))
        for _, r in sorted(collect_by_doc_id(result_df).items())
    ]
    assert actual == brute_force.compute_contamination(texts, items)


def test_spans_use_code_points_and_ngrams_do_not_cross_documents(spark):
    rows = [
        (1, "😀é, One two; THREE! x"),
        (2, "one two"),
        (None, "three"),
        (1, "one two three"),
    ]
    docs = made_up.with_extra_columns(
        documents(spark, rows * 2).coalesce(1), "items spans contaminated n"
    )
    benchmark_df = made_up.with_extra_columns(
        make_benchmark_df(spark, ["one two three"]), "doc_id"
    )
    result = find_contamination(docs, benchmark_df).collect()
    spans = [[tuple(span) for span in row.spans] for row in result]
    assert spans == 2 * [[(4, 18, 1, 3)], [], [], [(0, 13, 0, 3)]]
    assert {row.n for row in result} == {"mine"}
    assert drop_contaminated(docs, benchmark_df).collect() == 2 * docs.collect()[1:3]


def test_shift_table_skips_most_words(rng, monkeypatch):
    items = pa.table({"item_id": [1], "text": [make_random_text(rng, 200)]})
    (tables,) = decontamination._BenchmarkMatcher(items, 10).tables
    hash_counts, original_hashes = [], Texts.hashes
    monkeypatch.setattr(
        Texts,
        "hashes",
        lambda *args: hash_counts.append(len(args[1])) or original_hashes(*args),
    )
    assert not list(
        tables.occurrences(
            decontamination._TokenizedTexts(pa.array([make_random_text(rng, 20_000)]))
        )
    )
    assert sum(hash_counts) < 20_000 / 2


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, ["a"])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, ["a b"]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
