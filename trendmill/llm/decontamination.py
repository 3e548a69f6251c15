"""Detect benchmark contamination using the multi-pattern search of Wu and Manber (1994).

The search operates on words. The last *block* of words in the search window determines how far the
window can shift without skipping a match. When the shift is zero, the block's hash selects a bucket
of patterns ending with that block, and each pattern is verified directly against the text.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.llm.arrays import (
    Runs,
    Texts,
    make_byte_table,
    range_coverage_mask,
    lists,
    splitmix64,
    offsets_to_group_ids,
    ranges,
    find_runs,
)
from trendmill.operators.joins import broadcast_if_small
from trendmill.sources.scratch import materialize

BLOCK_WORDS = 3
# Each text gets one search cursor per this many words. All cursors advance in lockstep.
_WORDS_PER_CURSOR = 256
_SHIFT_SLOTS_PER_BLOCK = 16
_IS_WORD_BYTE = make_byte_table(lambda byte: byte.isalnum() or not byte.isascii())
_SPAN_TYPE = "struct<start: int, end: int, first_word: int, n_words: int>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the word spans in ``docs`` that match a window of a ``benchmark`` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds
    ``n_words``, ``n_hit``, ``contaminated``, ``items`` (sorted distinct ids of matched items) and
    ``spans`` (matched ranges, as both code point and word offsets).

    Texts are never truncated and rows are processed independently, so duplicate rows get identical
    results. Null and empty texts have no words. An item with a null id can match but is omitted
    from ``items``. An empty benchmark matches nothing, and empty input returns an empty DataFrame.

    The benchmark is split into shards of about ``shard_bytes`` that are sent to the tasks. Each
    shard requires one scan of the documents, and the final scan merges in the earlier hits.
    """
    items = benchmark.select("item_id", frames.text().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    items_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    spans_type = f"array<{_SPAN_TYPE}>"

    def search_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        add_hits = _BenchmarkMatcher(shard_items.toArrow(), window_words).add_hits
        schema = f"n_words long, items {items_type}, spans {spans_type}"
        return frames.with_kernel_columns(
            df, add_hits, schema, F.col("items"), F.col("spans")
        )

    docs = docs.withColumns(
        {"items": F.lit(None).cast(items_type), "spans": F.lit(None).cast(spans_type)}
    )
    if shard_hits := [
        _materialize_hits(search_shard(docs, shard_id))
        for shard_id in range(1, n_shards)
    ]:
        docs = frames.join_null_safe(
            docs, _merge_hits(shard_hits), {"digest": frames.text_digest()}
        )
    docs = search_shard(docs, 0)
    n_hit = F.aggregate("spans.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n)
    return docs.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""
    return frames.filter_documents(
        docs,
        lambda df: find_contamination(df, benchmark, window_words),
        ~F.col("contaminated"),
    )


def _materialize_hits(results_df: DataFrame) -> DataFrame:
    hits = F.when(F.size("spans") > 0, F.array(F.struct("items", "spans")))
    digest = frames.text_digest().alias("digest")
    return materialize(results_df.select(digest, F.inline(hits)), "hits")


def _merge_hits(shard_hits: list[DataFrame]) -> DataFrame:
    by_digest = reduce(DataFrame.union, shard_hits).distinct().groupBy("digest")
    merged_df = by_digest.agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("items", "spans"))
    )
    row_bytes = 64 + 32 * (F.size("items") + F.size("spans"))
    return broadcast_if_small(materialize(merged_df, "hits"), row_bytes)


class _TokenizedTexts:
    """A batch of texts split into words. Word hashes are computed on demand."""

    def __init__(self, strings: pa.Array):
        self.texts = Texts.of(strings).lower_ascii()
        self.ranges: Runs = self.texts.words(_IS_WORD_BYTE)

    def block_hashes(self, block_starts: np.ndarray, size: int) -> np.ndarray:
        word_indices = (block_starts + np.arange(size)[:, None]).ravel()
        hashes = self.texts.hashes(
            self.ranges.starts[word_indices], self.ranges.ends[word_indices]
        )
        return splitmix64(
            hashes.reshape(size, -1) + np.arange(size, dtype=np.uint64)[:, None]
        ).sum(axis=0)

    def phrase(self, first_word: int, n_words: int) -> bytes:
        starts = self.ranges.starts[first_word : first_word + n_words].tolist()
        ends = self.ranges.ends[first_word : first_word + n_words].tolist()
        return b" ".join(
            [self.texts.data[start:end] for start, end in zip(starts, ends)]
        )


class _WuManberTables:
    """Shift table and suffix buckets for patterns of a single length."""

    def __init__(
        self,
        items: _TokenizedTexts,
        window_starts: np.ndarray,
        item_ids: np.ndarray,
        length: int,
    ):
        self.items, self.length = items, length
        self.block = min(BLOCK_WORDS, length)
        max_offset = length - self.block
        block_starts = np.flatnonzero(
            range_coverage_mask(
                items.ranges.bounds[-1], window_starts, window_starts + max_offset + 1
            )
        )
        self.shifts = np.full(
            _SHIFT_SLOTS_PER_BLOCK * len(block_starts),
            min(max_offset + 1, 255),
            np.uint8,
        )
        hashes = items.block_hashes(block_starts, self.block)
        block_indices = np.searchsorted(block_starts, window_starts)
        window_hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(max_offset + 1):
            self.shifts[self._slots(hashes[block_indices + offset])] = min(
                max_offset - offset, 255
            )
            window_hashes = splitmix64(window_hashes) + hashes[block_indices + offset]

        # Deduplicate identical windows into a single pattern with a list of item ids.
        keys = self._bucket_keys(items, window_starts)
        order = np.lexsort((window_hashes, keys))
        is_new = np.append(
            True, (np.diff(keys[order]) != 0) | (np.diff(window_hashes[order]) != 0)
        )
        self.keys = keys[order][is_new]
        self.firsts = window_starts[order][is_new]
        self.item_ids = item_ids[order]
        self.item_bounds = np.flatnonzero(np.append(is_new, True))

    def _bucket_keys(
        self, words: _TokenizedTexts, window_starts: np.ndarray
    ) -> np.ndarray:
        """Combine each window's suffix hash (the bucket) and prefix hash (its order within it)."""
        suffix_hashes = words.block_hashes(
            window_starts + self.length - self.block, self.block
        )
        return suffix_hashes << 32 | words.block_hashes(window_starts, self.block) >> 32

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(len(self.shifts))

    def _stops(self, words: _TokenizedTexts) -> np.ndarray:
        """Return the starting word index of every window that the shift table cannot rule out."""
        bounds = words.ranges.bounds
        n_windows = np.maximum(np.diff(bounds) - self.length + 1, 0)
        n_cursors = -(-n_windows // _WORDS_PER_CURSOR)
        cursors = np.repeat(bounds[:-1], n_cursors) + _WORDS_PER_CURSOR * ranges(
            0 * n_cursors, n_cursors
        )
        limits = np.minimum(
            cursors + _WORDS_PER_CURSOR, np.repeat(bounds[:-1] + n_windows, n_cursors)
        )
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = words.block_hashes(
                cursors + self.length - self.block, self.block
            )
            shifts = self.shifts[self._slots(suffix_hashes)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def occurrences(self, words: _TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each match's starting word index and the ids of the items containing it."""
        candidates = self._stops(words)
        keys = self._bucket_keys(words, candidates)
        starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - starts
        for first_word, pattern_id in zip(
            np.repeat(candidates, sizes).tolist(), ranges(starts, sizes).tolist()
        ):
            pattern = self.items.phrase(self.firsts[pattern_id], self.length)
            if words.phrase(first_word, self.length) == pattern:
                yield first_word, self.item_ids[
                    self.item_bounds[pattern_id] : self.item_bounds[pattern_id + 1]
                ]


class _BenchmarkMatcher:
    """Matcher for all windows in one benchmark shard."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _TokenizedTexts(items["text"].combine_chunks())
        item_ids = np.array(items["item_id"].to_pylist(), object)
        n_words = np.diff(words.ranges.bounds)
        lengths = np.minimum(n_words, window_words)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, n_words - length + 1, 0)
            window_starts = ranges(words.ranges.bounds[:-1], n_windows)
            self.tables.append(
                _WuManberTables(
                    words, window_starts, np.repeat(item_ids, n_windows), length
                )
            )

    def add_hits(
        self, strings: pa.Array, prior_items: pa.Array, prior_spans: pa.Array
    ) -> dict:
        """Search the texts and merge the hits with those from earlier shards."""
        words = _TokenizedTexts(strings)
        bounds = words.ranges.bounds
        matched_items = [set(ids or ()) for ids in prior_items.to_pylist()]
        hits = [
            (offset + span["first_word"], span["n_words"])
            for offset, spans in zip(bounds, prior_spans.to_pylist())
            for span in spans or ()
        ]
        word_to_text = offsets_to_group_ids(bounds)
        for tables in self.tables:
            for first_word, item_ids in tables.occurrences(words):
                hits.append((first_word, tables.length))
                matched_items[word_to_text[first_word]].update(item_ids)

        starts, lengths = np.array(hits, np.int64).reshape(-1, 2).T
        spans = find_runs(
            range_coverage_mask(bounds[-1], starts, starts + lengths), bounds
        )
        span_fields = words.texts.character_spans(words.ranges, spans) | {
            "first_word": spans.starts - bounds[offsets_to_group_ids(spans.bounds)],
            "n_words": spans.ends - spans.starts,
        }
        return {
            "n_words": np.diff(bounds),
            "items": [sorted(ids - {None}) for ids in matched_items],
            "spans": lists(spans.bounds, span_fields),
        }
