"""Passage-level deduplication by hashing sliding windows of sentences."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.llm.arrays import (
    NOT_SPACE,
    Runs,
    Texts,
    counts_to_offsets,
    range_coverage_mask,
    group_sums,
    lists,
    splitmix64,
    offsets_to_group_ids,
    find_runs,
)

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_FULLWIDTH_TERMINATORS = [list(char.encode()) for char in "。！？"]
_RESULT_SCHEMA = (
    "deduplicated_text string, n_sentences long, n_removed long, "
    "removed_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Minimum span lengths that prevent coincidental matches from counting as duplicates.

    A *span* is at least ``sentences`` consecutive sentences whose words total ``min_bytes`` or
    more, or a shorter run of sentences with at least ``long_words`` words.
    """

    sentences: int = 3
    min_bytes: int = 80
    long_words: int = 20

    def __post_init__(self):
        if min(self.sentences, self.min_bytes, self.long_words) < 1:
            raise ValueError("all lengths must be positive")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a span that occurs earlier in the corpus.

    Sentences end at a line break, period, question mark or exclamation mark. They are compared
    word by word, ignoring whitespace and ASCII case. Occurrences are ordered by ``doc_id`` (nulls
    last), then by text hash if different texts share an id, then by position in the text. Rows
    with the same id and text count as one document and get identical results.

    Adds ``deduplicated_text``, ``n_sentences``, ``n_removed`` and ``removed_spans`` (code point
    offsets). Texts are never truncated, and those with nothing removed are preserved byte for
    byte. Null texts stay null, and empty input returns an empty DataFrame.

    A single aggregation on the 96-bit span hash selects each span's first occurrence. Map-side
    partial aggregation prevents skew, even if a passage appears in every document. Only first
    occurrences are joined back to their documents; all other spans are duplicates.
    """
    max_id = np.iinfo(np.int64).max
    join_keys = {
        "id": F.coalesce(F.col("doc_id"), F.lit(max_id)),
        "version": F.hash("text"),
    }
    spans = frames.flat_map_kernel(
        docs,
        partial(_hash_spans, rule),
        "hash long, check int, id long, version int, span int",
        *(expr.alias(name) for name, expr in join_keys.items()),
    )
    first_spans = frames.temp_column_name()
    first_occurrences = (
        spans.groupBy("hash", "check")
        .agg(F.min(F.struct("id", "version", "span")).alias("first"))
        .groupBy("first.id", "first.version")
        .agg(F.collect_list("first.span").alias(first_spans))
    )
    joined = frames.join_null_safe(docs, first_occurrences, join_keys)
    result = frames.with_kernel_columns(
        joined,
        partial(_remove_duplicate_sentences, rule),
        _RESULT_SCHEMA,
        F.col(first_spans),
    )
    text_or_null = F.when(F.col("text").isNotNull(), F.col("deduplicated_text"))
    return result.drop(first_spans).withColumn("deduplicated_text", text_or_null)


class _Sentences:
    """Sentence boundaries for a batch of texts, as word ranges and byte ranges."""

    def __init__(self, strings: pa.Array):
        self.texts = Texts.of(strings)
        codes = self.texts.codes()
        lead_idx = np.flatnonzero(codes[:-2] >= 0xE0)
        triples = codes[lead_idx[:, None, None] + np.arange(3)]
        fullwidth_ends = (
            lead_idx[(triples == _FULLWIDTH_TERMINATORS).all(axis=2).any(axis=1)] + 3
        )
        self.words = words = find_runs(
            self.texts.codes(NOT_SPACE), self.texts.bounds, fullwidth_ends
        )

        last_idx = words.ends - 1
        last_idx -= np.isin(codes[last_idx], _CLOSING_PUNCTUATION) & (
            last_idx > words.starts
        )
        is_boundary = np.concatenate(
            [[True], np.isin(codes[last_idx], _SENTENCE_TERMINATORS)]
        )
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(codes == ord("\n")))
        ] = True
        is_boundary[np.searchsorted(words.starts, fullwidth_ends)] = True
        is_boundary[words.bounds] = True
        self.word_bounds = np.flatnonzero(is_boundary)
        self.ranges = Runs(
            words.starts[self.word_bounds[:-1]],
            words.ends[self.word_bounds[1:] - 1],
            np.searchsorted(self.word_bounds, words.bounds),
        )

    def spans(self, rule: SpanRule) -> Runs:
        """Return the shortest span starting at, and the shortest ending at, each sentence.

        Every longer span is a union of these, so only these need to be hashed.
        """
        bounds = self.ranges.bounds
        word_bounds = self.word_bounds
        cum_bytes = counts_to_offsets(self.words.ends - self.words.starts)[word_bounds]
        sent_idx = np.arange(bounds[-1])
        text_idx = offsets_to_group_ids(bounds)

        ends = np.maximum(
            sent_idx + rule.sentences,
            np.searchsorted(cum_bytes, cum_bytes[:-1] + rule.min_bytes),
        )
        ends = np.minimum(
            ends, np.searchsorted(word_bounds, word_bounds[:-1] + rule.long_words)
        )
        starts = np.searchsorted(cum_bytes, cum_bytes[1:] - rule.min_bytes, "right") - 1
        starts = np.maximum(
            np.minimum(sent_idx + 1 - rule.sentences, starts),
            np.searchsorted(word_bounds, word_bounds[1:] - rule.long_words, "right")
            - 1,
        )
        forward = (sent_idx << 32 | ends)[ends <= bounds[text_idx + 1]]
        backward = (starts << 32 | sent_idx + 1)[starts >= bounds[text_idx]]
        starts, ends = np.divmod(np.union1d(forward, backward), 1 << 32)
        return Runs(starts, ends, np.searchsorted(starts, bounds))


def _hash_spans(
    rule: SpanRule, strings: pa.Array, ids: pa.Array, versions: pa.Array
) -> dict:
    sentences = _Sentences(strings)
    spans = sentences.spans(rule)
    words = sentences.words
    word_bounds = sentences.word_bounds
    positions = (
        np.arange(word_bounds[-1]) - word_bounds[offsets_to_group_ids(word_bounds)]
    )
    word_hashes = splitmix64(
        sentences.texts.lower_ascii().hashes(words.starts, words.ends)
        + positions.view("u8")
    )
    sent_hashes = np.stack(
        [
            group_sums(terms, word_bounds)
            for terms in (word_hashes, splitmix64(word_hashes))
        ]
    )

    hashes = np.zeros((2, len(spans.starts)), np.uint64)
    span_lengths = spans.ends - spans.starts
    for step in range(span_lengths.max(initial=0)):
        active = np.flatnonzero(span_lengths > step)
        hashes[:, active] = (
            splitmix64(hashes[:, active]) + sent_hashes[:, spans.starts[active] + step]
        )
    text_idx = offsets_to_group_ids(spans.bounds)
    return {
        "hash": hashes[0].view(np.int64),
        "check": hashes[1].astype(np.int32),
        "id": ids.take(text_idx),
        "version": versions.take(text_idx),
        "span": np.arange(len(text_idx)) - spans.bounds[text_idx],
    }


def _remove_duplicate_sentences(
    rule: SpanRule, strings: pa.Array, first_spans: pa.ListArray
) -> dict:
    sentences = _Sentences(strings)
    spans, texts, (starts, ends, bounds) = (
        sentences.spans(rule),
        sentences.texts,
        sentences.ranges,
    )
    offsets = np.repeat(
        spans.bounds[:-1], first_spans.value_lengths().fill_null(0).to_numpy()
    )
    is_repeat = np.ones(len(spans.starts), bool)
    is_repeat[offsets + first_spans.flatten().to_numpy()] = False
    is_removed = range_coverage_mask(
        bounds[-1], spans.starts[is_repeat], spans.ends[is_repeat]
    )
    removed = find_runs(is_removed, bounds)

    # Also remove each passage's trailing whitespace, and its leading whitespace if it ends the text.
    text_idx = offsets_to_group_ids(removed.bounds)
    is_first = removed.starts == bounds[text_idx]
    is_last = removed.ends == bounds[text_idx + 1]
    prev_ends = np.where(is_first, texts.bounds[text_idx], ends[removed.starts - 1])
    cut_starts = np.where(is_last, prev_ends, starts[removed.starts])
    cut_ends = np.where(
        is_last, texts.bounds[text_idx + 1], starts.take(removed.ends, mode="clip")
    )
    retained_ranges = zip(
        [0, *cut_ends.tolist()], [*cut_starts.tolist(), len(texts.data)]
    )
    deduplicated = Texts(
        b"".join([texts.data[start:end] for start, end in retained_ranges]),
        texts.bounds - counts_to_offsets(cut_ends - cut_starts)[removed.bounds],
    )
    return {
        "deduplicated_text": deduplicated.to_arrow(pa.string()),
        "n_sentences": np.diff(bounds),
        "n_removed": group_sums(is_removed, bounds, np.int64),
        "removed_spans": lists(
            removed.bounds, texts.character_spans(sentences.ranges, removed)
        ),
    }
