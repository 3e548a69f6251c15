import re
from collections import Counter

import pytest

from tests.llm import brute_force, made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
)
from trendmill.llm import queries
from trendmill.llm.repeated_spans import SpanRule, remove_repeated_spans

ANY_THREE_SENTENCES_RULE = SpanRule(min_bytes=1)


def sentences_of(text: str | None) -> list[tuple[bytes, ...]]:
    terminator_pattern = r"""(?a)([.!?]["')\]]?(?=\s)|[。！？])"""
    lines = re.sub(terminator_pattern, "\\1\n", brute_force.lower_ascii(text))
    return [
        words for line in lines.split("\n") if (words := tuple(line.encode().split()))
    ]


def expected_retained_sentences(texts: list, rule: SpanRule) -> list[list]:
    """Return each text's sentences, excluding previously seen spans long enough to match the rule."""
    seen_hashes, results = set(), []
    for sentences in map(sentences_of, texts):
        removed_indices = set()
        for start in range(len(sentences)):
            span_hash, num_bytes, num_words = 0, 0, 0
            for end, sentence in enumerate(
                sentences[start : start + rule.long_words], start + 1
            ):
                span_hash = hash((span_hash, sentence))
                num_bytes = num_bytes + sum(map(len, sentence))
                num_words = num_words + len(sentence)
                meets_sentence_rule = (
                    end - start >= rule.sentences and num_bytes >= rule.min_bytes
                )
                if meets_sentence_rule or num_words >= rule.long_words:
                    removed_indices.update(
                        range(start, end) if span_hash in seen_hashes else ()
                    )
                    seen_hashes.add(span_hash)
        results.append(
            [
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            ]
        )
    return results


def test_deduplication_job_matches_brute_force(spark, corpus):
    docs = sorted(made_up.table(corpus, "documents"), key=lambda doc: doc["doc_id"])
    result = collect_by_doc_id(queries.deduplicated_passages(spark, corpus))
    expected = expected_retained_sentences([doc["text"] for doc in docs], SpanRule())
    assert len(result) == len(docs)
    for doc, retained in zip(docs, expected):
        row = result[doc["doc_id"]]
        assert (sentences_of(row.text), row.n_sentences - row.n_removed) == (
            retained,
            len(retained),
        )
        assert row.n_removed or row.text == doc["text"]


@pytest.mark.parametrize(
    "rule",
    [ANY_THREE_SENTENCES_RULE, SpanRule(sentences=4, min_bytes=30, long_words=14)],
)
def test_matches_brute_force_on_random_sentence_sequences_and_edge_cases(
    spark, rng, rule
):
    terminators = [". ", '?" ', "\n", "。"]
    sentence_pool = [
        make_random_text(rng, length) + rng.choice(terminators)
        for length in [1, 1, 1, 2, 3, 5, 8, 15]
    ]
    texts = [
        "".join(rng.choices(sentence_pool, k=rng.randint(0, 12))) for _ in range(150)
    ]
    long_text = ". ".join(make_random_text(rng, 6) for _ in range(20_000))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        "New. " + long_text[len(long_text) // 2 :],
    ]
    result = collect_by_doc_id(remove_repeated_spans(documents(spark, texts), rule))
    actual = [sentences_of(result[i].deduplicated_text) for i in range(len(texts))]
    assert actual == expected_retained_sentences(texts, rule)
    assert all(
        row.deduplicated_text == row.text
        for row in result.values()
        if not row.n_removed
    )


def test_removes_spans_with_null_ids_duplicate_rows_and_column_name_collisions(spark):
    cases = [
        (1, "One. Two! Three?", "One. Two! Three?", ()),
        (1, "One. Two! Three?", "One. Two! Three?", ()),
        (2, "Ünï.\nONE.  two!\nthree? Tail.", "Ünï.\nTail.", ((5, 22),)),
        (3, "Head. One. Two! Three?\n", "Head.", ((6, 22),)),
        (4, "One. Two! Other.", "One. Two! Other.", ()),
        (5, "A. B. C. X. A. B. C.", "A. B. C. X.", ((12, 20),)),
        (None, " One. Two! Three? ", "", ((1, 17),)),
        (None, None, None, ()),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    docs = made_up.with_extra_columns(docs, "id version span first hash n_removed")
    rows = remove_repeated_spans(docs, ANY_THREE_SENTENCES_RULE).collect()
    assert Counter(
        (
            row.doc_id,
            row.text,
            row.deduplicated_text,
            tuple(map(tuple, row.removed_spans)),
        )
        for row in rows
    ) == Counter(cases)
    assert {(row.id, row.version, row.span) for row in rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
