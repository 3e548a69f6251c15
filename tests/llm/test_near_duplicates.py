from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_random_text,
)
from trendmill.llm import near_duplicates, queries
from trendmill.llm.minhash import MinHash
from trendmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from trendmill.sources.scratch import materialize

BIGRAM_MINHASH = MinHash(shingle_words=2)


def assert_matches_brute_force(result_df, texts: dict, width: int):
    groups = brute_force.groups(texts, width)
    assert {
        doc_id: (r.n_shingles, r.component_id, r.kept)
        for doc_id, r in collect_by_doc_id(result_df).items()
    } == {
        doc_id: (
            len(brute_force.shingles(text, width)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    }


def test_job_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in made_up.table(corpus, "documents")}
    assert_matches_brute_force(queries.near_duplicates(spark, corpus), texts, width=2)


def test_finds_all_matches_with_skewed_buckets_chains_and_edge_cases(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "NODES_PER_LANE", 16)
    monkeypatch.setattr(near_duplicates, "PACK_SHINGLES", 1000)
    base_text = make_random_text(rng, 100)
    long_text = make_random_text(rng, 60_000)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(300)]
    texts.append(make_random_text(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 2000),
        long_text[: len(long_text) // 2] + " " + make_random_text(rng, 30_000),
    ]
    texts += [
        "a b c d e f",
        "A\tb  c\nd e",
        "p q r s t",
        "p q r s",
        "Solo",
        " solo ",
        "É",
        "é",
    ]
    texts += 2 * EDGE_CASE_TEXTS
    result_df = find_near_duplicate_groups(documents(spark, texts), BIGRAM_MINHASH)
    assert_matches_brute_force(result_df, dict(enumerate(texts)), width=2)


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark, rng, monkeypatch):
    original = made_up.words(rng, 200)
    texts = [" ".join(original)]
    for variant_id in range(600):
        edit_positions = rng.sample(range(0, 200, 2), 8)
        texts.append(
            " ".join(
                f"{variant_id}" if i in edit_positions else w
                for i, w in enumerate(original)
            )
        )
    max_row_counts = Counter()

    def materialize_and_count(df, purpose: str):
        materialized_df = materialize(df, purpose)
        max_row_counts[purpose] = max(max_row_counts[purpose], materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_duplicates, "materialize", materialize_and_count)
    groups_df = find_near_duplicate_groups(documents(spark, texts), BIGRAM_MINHASH)
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert len(texts) < max_row_counts["seats"] < 20 * len(texts)


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_corrects_for_low_bit_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, minima=1024, bits=bits)
    shifts = [0, 50, 300, 600, 5000]
    texts = [" ".join(map(str, range(shift, shift + 900))) for shift in shifts]
    sketches_df = minhash.sketch(documents(spark, texts))
    base_signature = collect_by_doc_id(sketches_df)[0].signature
    assert len(base_signature) * 64 == bits * 1024
    estimate = minhash.estimate(F.col("first"), F.col("signature"))
    estimates = collect_by_doc_id(
        sketches_df.withColumn("first", F.lit(base_signature)).withColumn(
            "value", estimate
        )
    )
    for doc_id, shift in enumerate(shifts):
        jaccard = max(900 - shift, 0) / (900 + shift)
        assert estimates[doc_id].value == pytest.approx(jaccard, abs=0.08)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, rng):
    text_a, text_b, text_c = (make_random_text(rng, 80) for _ in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_a + " x"),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(7, text_c), (8, None), (8, None), (9, "")]
    docs = made_up.with_extra_columns(
        documents(spark, rows), "kept digest node signature leads"
    )

    groups = find_near_duplicate_groups(docs).collect()
    assert Counter((row.doc_id, row.component_id, row.kept) for row in groups) == {
        (None, 5, False): 1,
        (5, 5, True): 3,
        (None, None, True): 2,
        (7, 7, True): 1,
        (8, 8, True): 2,
        (9, 9, True): 1,
    }
    assert {(row.digest, row.node, row.signature) for row in groups} == {("mine",) * 3}

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.kept) for row in deduplicated_df.collect()
    ) == Counter((doc_id, "mine") for doc_id in (5, None, 7, 8, 8, 9))


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_lower_threshold_reduces_band_width():
    assert [MinHash(threshold=t).band_width for t in (0.5, 0.8, 0.9)] == [2, 6, 9]
    with pytest.raises(ValueError):
        MinHash(minima=100)
