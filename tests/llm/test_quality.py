import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from trendmill.llm import quality, queries
from trendmill.llm.quality import QualityModel

RATINGS_SCHEMA = "doc_id long, grade int"
# Fraction of words deliberately corrupted in the synthetic texts for each grade.
NOISE_RATE_BY_GRADE = {1: 0.9, 2: 0.5, 4: 0.2, 5: 0.0}


def make_noisy_text(rng, grade: int, num_words: int = 150) -> str:
    words = made_up.words(rng, num_words)
    return " ".join(
        f"{w.upper()}$$" if rng.random() < NOISE_RATE_BY_GRADE[grade] else w
        for w in words
    )


def test_quality_job_is_accurate_on_held_out_labels(spark, corpus):
    rows = collect_by_doc_id(queries.quality_grades(spark, corpus))
    labels = [
        label
        for label in made_up.table(corpus, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert len(rows) == len(made_up.table(corpus, "documents"))
    for target in (0, 1):
        keep_flags = [
            rows[label["doc_id"]].keep for label in labels if label["quality"] == target
        ]
        assert np.mean(keep_flags) == pytest.approx(target, abs=0.1)


def test_model_distinguishes_four_grades_and_handles_edge_cases(spark, rng):
    train_grades = rng.choices(list(NOISE_RATE_BY_GRADE), k=400)
    texts = [make_noisy_text(rng, grade) for grade in train_grades] + EDGE_CASE_TEXTS
    ratings = [
        *enumerate(train_grades + [1] * len(EDGE_CASE_TEXTS)),
        (0, train_grades[0]),
        (None, 5),
        (3, None),
    ]
    model = QualityModel.fit(
        made_up.with_extra_columns(documents(spark, texts), "grade"),
        spark.createDataFrame(ratings, RATINGS_SCHEMA),
    )
    assert list(model.grades) == list(NOISE_RATE_BY_GRADE) and all(
        np.diff(model.thresholds) > 0
    )

    test_grades = rng.choices(list(NOISE_RATE_BY_GRADE), k=100)
    texts = [make_noisy_text(rng, grade) for grade in test_grades] + EDGE_CASE_TEXTS
    texts += [
        make_noisy_text(rng, 5, 2000) + " " + make_noisy_text(rng, 1, 200_000),
        (None, texts[0]),
    ]
    docs = made_up.with_extra_columns(
        documents(spark, texts), "keep expected_grade merit"
    )
    rows = collect_by_doc_id(model.grade(docs, min_grade=3))
    assert (
        np.mean(
            [abs(rows[i].expected_grade - grade) for i, grade in enumerate(test_grades)]
        )
        < 0.25
    )
    assert (
        np.mean([rows[i].keep == (grade >= 3) for i, grade in enumerate(test_grades)])
        >= 0.95
    )
    assert all(
        1 <= r.expected_grade <= 5 and 0 <= r.tail_probability <= 1
        for r in rows.values()
    )
    assert {
        (rows[i].expected_grade, rows[i].tail_probability) for i in (100, 101, 102)
    } == {(1, 0)}
    assert not rows[100 + len(EDGE_CASE_TEXTS)].keep
    assert rows[None][1:] == rows[0][1:] and rows[0].merit == "mine"


def test_gradient_matches_finite_differences(rng):
    levels = np.array([0, 1, 2, 3, 1])
    sample_weights = np.array([1.0, 2, 1, 0.5, 1])
    texts = pa.array([make_noisy_text(rng, 2, 8) for _ in levels])
    examples = quality._Examples.of(texts, levels, sample_weights)
    parameters = np.random.default_rng(1).normal(
        0, 0.3, (1 << quality.FEATURE_BITS) + 3
    )

    def loss(index: int, delta: float) -> float:
        perturbed = parameters.copy()
        perturbed[index] += delta
        tail_probs = quality._tail_probabilities(
            quality._Features.of(texts).times(perturbed),
            quality._decode_thresholds(perturbed),
        )
        return -sample_weights @ np.log(-np.diff(tail_probs)[range(5), levels])

    active_indices, gradient = quality._gradient(parameters, examples)
    numerical_gradient = [
        (loss(index, 1e-6) - loss(index, -1e-6)) / 2e-6 for index in active_indices[-8:]
    ]
    assert gradient[-8:] == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(("ratings", "grade"), [([], 0), ([(0, 4)], 4)])
def test_handles_fewer_than_two_grades_and_empty_input(spark, ratings, grade):
    docs = documents(spark, ["ka lo"])
    model = QualityModel.fit(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    (row,) = model.grade(docs, min_grade=1).collect()
    assert (row.expected_grade, row.keep) == (grade, grade >= 1)
    assert model.grade(documents(spark, []), min_grade=1).collect() == []
