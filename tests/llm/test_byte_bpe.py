import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
)
from trendmill.llm import byte_bpe, queries
from trendmill.llm.byte_bpe import Encoder, Vocabulary, decode, encode

EDGE_CASE_FRAGMENTS = [
    *"ast1 .'\n\r\t\x1c\u00a0\u0085\u2003\u3000é日😀",
    "'ll",
    "'re",
    "  ",
    "\n\n",
    "the",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, offsets=True, round_trip=True)


def test_job_matches_reference_encoder(spark, corpus, independent_bpe):
    expected = []
    for doc in made_up.table(corpus, "documents"):
        ids = independent_bpe.encode_ordinary(doc["text"])
        digests = map(brute_force.sha256, (" ".join(map(str, ids)), doc["text"]))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, corpus).collect())
    ) == sorted(expected)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_chunking_preserves_token_ids_and_offsets(encoder, independent_bpe, texts):
    result = encoder(pa.array(texts))
    assert result["token_ids"].to_pylist() == list(
        map(independent_bpe.encode_ordinary, texts)
    )
    assert result["decoded_bytes"].to_pylist() == [text.encode() for text in texts]
    offsets = [
        [(o["start"], o["end"]) for o in spans]
        for spans in result["offsets"].to_pylist()
    ]
    assert offsets == [encoder.tokenizer.encode(text).offsets for text in texts]


def test_round_trips_edge_case_long_and_duplicate_rows(
    spark, rng, vocabulary, independent_bpe
):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", make_random_text(rng, 300_000)]
    docs = made_up.with_extra_columns(
        documents(spark, [(None, t) for t in texts * 2]), "token_ids ids"
    )
    rows = (
        decode(encode(docs, vocabulary, offsets=True), vocabulary).toArrow().to_pylist()
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == independent_bpe.encode_ordinary(text)
        assert row["n_tokens"] == len(row["token_ids"]) == len(row["offsets"])
        assert (row["decoded_text"], row["ids"]) == (text, "mine")


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, vocabulary, independent_bpe
):
    ids = independent_bpe.encode_ordinary("a😀")
    assert len(ids) > 2
    id_lists = [ids, ids[:-1], [ids[0], 10**6, -1, None], [], None]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_doc_id(decode(df, vocabulary))
    texts = [decoded[i].decoded_text for i in range(5)]
    assert texts == ["a😀", "a\ufffd", "a" + 3 * "\ufffd", "", ""]
    assert decoded[1].decoded_bytes == independent_bpe.decode_bytes(ids[:-1])


def test_cache_overflow_and_json_vocabulary_preserve_token_ids(
    rng, independent_bpe, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", 4000)
    encoder = Encoder(
        Vocabulary.from_json(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    for text in (make_random_text(rng, 100) for _ in range(10)):
        (ids,) = encoder(pa.array([text]))["token_ids"].to_pylist()
        assert ids == independent_bpe.encode_ordinary(text)
    assert len(encoder.known) < 400


def test_empty_table_has_no_tokens(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
