from itertools import product

import numpy as np
import pytest

from tests.llm import made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_random_text,
)
from trendmill.llm import queries
from trendmill.llm.crf import forward_backward
from trendmill.llm.toxicity import ToxicityModel

# Nonsense words used as placeholders for insults in these tests.
INSULTS = ["grobnik", "zwirf", "blärgh"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(rng, num_words: int = 60) -> str:
    words = made_up.words(rng, num_words)
    for _ in range(max(2, num_words // 30)):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(3)
    lengths = [1, 9, 2, 7] * 12
    unary_potentials = [rng.normal(0, 3, length) for length in lengths]
    expected_unary, expected_pairwise = [], []
    for potentials in unary_potentials:
        tags = np.array(list(product([0, 1], repeat=len(potentials))))
        pair_indicators = np.pad(tags[:, 1:] * tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tags @ potentials + 2.5 * pair_indicators.sum(axis=1))
        expected_unary.extend(weights @ tags / weights.sum())
        expected_pairwise.extend(weights @ pair_indicators / weights.sum())
    transition_mask = np.concatenate(
        [np.arange(length) > 0 for length in [*lengths, 1]]
    )
    unary_marginals, pairwise_marginals = forward_backward(
        np.concatenate(unary_potentials), 2.5 * transition_mask
    )
    assert unary_marginals == pytest.approx(expected_unary, rel=1e-9)
    assert pairwise_marginals * transition_mask[:-1] == pytest.approx(
        expected_pairwise, rel=1e-9
    )


def test_toxicity_job_is_accurate_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    labels = [
        label
        for label in made_up.table(data_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    is_toxic = np.array([label["toxic"] for label in labels], bool)
    predicted = np.array([rows[label["doc_id"]].predicted for label in labels])
    assert predicted[is_toxic].mean() >= 0.9
    assert predicted[~is_toxic].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, rng, tmp_path_factory):
    docs = [
        (i, make_toxic_text(rng) if i % 4 == 0 else make_random_text(rng, 60))
        for i in range(120)
    ]

    def compute_scores(flipped_ids: set[int]) -> dict:
        labels = [(i, 1, int((i % 4 == 0) != (i in flipped_ids))) for i, _ in docs]
        data_dir = made_up.write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)
        return collect_by_doc_id(queries.toxicity_scores(spark, data_dir))

    baseline = compute_scores(set())
    assert (
        compute_scores({doc_id for doc_id, row in baseline.items() if row.held_out})
        == baseline
    )


def test_model_learns_spans_from_document_labels_and_handles_edge_cases(spark, rng):
    base_text = make_toxic_text(rng) + " innocent bystander"
    texts = [make_toxic_text(rng) for _ in range(60)] + [
        apply_random_edits(rng, base_text, 1) for _ in range(40)
    ]
    texts += [make_random_text(rng, 60) for _ in range(300)] + EDGE_CASE_TEXTS
    labels = [(i, int(i < 100)) for i in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (200, None),
    ]
    model = ToxicityModel.fit(
        made_up.with_extra_columns(documents(spark, texts), "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )

    cases = [
        f"😀 “BLÄRGH”, {make_random_text(rng, 20)} zwirf",
        make_toxic_text(rng, 200_000),
        make_random_text(rng, 200_000),
    ]
    cases += ["ka lo innocent bystander", *EDGE_CASE_TEXTS]
    docs = made_up.with_extra_columns(
        documents(spark, [*cases, (None, cases[0])]), "score spans words"
    )
    rows = collect_by_doc_id(model.score(docs))
    assert [rows[i].predicted for i in range(len(cases))] == [1, 1] + [0] * (
        len(cases) - 2
    )
    assert [cases[0][span.start : span.end] for span in rows[0].spans] == [
        "BLÄRGH",
        "zwirf",
    ]
    assert rows[None][1:] == rows[0][1:] and rows[0].words == "mine"
    assert rows[4].score == rows[5].score == 0
    assert model.drop_toxic(docs).collect() == docs.collect()[2:-1]


def test_model_learns_phrases_from_span_annotations(spark, rng):
    phrase, rows = "go eat gravel", []
    for doc_id in range(200):
        prefix = make_random_text(rng, 15) + " "
        suffix = " " + make_random_text(rng, 15)
        spans = [(len(prefix), len(prefix + phrase))] * (doc_id % 2)
        middle = phrase if spans else rng.choice(phrase.split())
        rows.append((doc_id, prefix + middle + suffix, doc_id % 2, spans))
    schema = (
        "doc_id long, text string, toxic int, spans array<struct<start: int, end: int>>"
    )
    labelled_df = spark.createDataFrame(rows, schema)
    model = ToxicityModel.fit(labelled_df, labelled_df, spans="spans")
    scored_rows = collect_by_doc_id(
        model.score(documents(spark, ["ka go eat gravel lo", "ka eat lo gravel mi go"]))
    )
    assert [list(map(tuple, scored_rows[i].spans)) for i in (0, 1)] == [[(3, 16)], []]
    assert [scored_rows[i].predicted for i in (0, 1)] == [1, 0]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)], [(0, 1), (1, 0)]])
def test_handles_insufficient_training_data_and_empty_input(spark, labels):
    docs = documents(spark, ["ka lo", ""])
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [0, 0]
    assert model.score(documents(spark, [])).collect() == []
