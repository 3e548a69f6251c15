"""Byte-level BPE encoding and decoding over Arrow batches, using ``tokenizers`` to encode.

The library's byte-level model represents each byte as one printable character. Decoding reverses
that mapping. A token can end partway through a character, so the bytes of a whole sequence are
concatenated before they are decoded as UTF-8.
"""

import base64
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from trendmill.llm import frames
from trendmill.llm.arrays import (
    Texts,
    counts_to_offsets,
    make_byte_table,
    lists,
    offsets_to_group_ids,
)

# Size limit for the per-task cache of encoded text segments and their token ids.
MEMO_BYTES = 16 << 20
_PIECES_PER_CALL = 1024
_OFFSETS_SCHEMA = "offsets array<struct<start: int, end: int>>"

_LETTER, _SIGN, _SPACE, _BREAK, _WIDE, _UNSURE = range(6)


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE if byte == b" " else _BREAK
    # Control characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
    if byte < b" " or byte in b"\xc2\xe1\xe2\xe3":
        return _UNSURE
    return _LETTER if byte.isalpha() else _SIGN if byte.isascii() else _WIDE


_BYTE_CLASSES = make_byte_table(_classify_byte)


def bytes_to_unicode() -> list[str]:
    """Map visible bytes to themselves and all others to consecutive characters from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


class Vocabulary:
    """A byte-level BPE vocabulary that uses the standard byte-level pre-tokenizer regex."""

    def __init__(
        self, ids: dict[str, int], merges: list[tuple[str, str]], whole_words: bool
    ):
        tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=whole_words))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._definition = tokenizer.to_str()
        if not ids.keys() >= set(bytes_to_unicode()):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in ids.items()
        }
        self.tokens = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its id per line.

        Any adjacent pair that concatenates to a token is merged, lowest token id first.
        """
        byte_encoder = bytes_to_unicode()
        ids = {
            base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
            for token, rank in map(
                bytes.split, filter(None, Path(path).read_bytes().splitlines())
            )
        }
        merges = [
            (token[:split_point], token[split_point:])
            for token in sorted(ids, key=ids.get)
            for split_point in range(1, len(token))
            if token[:split_point] in ids and token[split_point:] in ids
        ]
        return cls(ids, merges, whole_words=True)

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Load the tokens and merges from a ``tokenizers`` JSON file."""
        model = json.loads(Tokenizer.from_file(str(path)).to_str())["model"]
        return cls(
            model["vocab"], list(map(tuple, model["merges"])), model["ignore_merges"]
        )

    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def join(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Unknown and null ids decode to U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        tokens = Texts.of(
            self.tokens.take(masked_ids).fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        row_offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return Texts(tokens.data, tokens.bounds[row_offsets]).to_arrow(pa.binary())


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. No special tokens are added or recognised.

    With ``offsets``, also add each token's code point range. If a character is split across
    tokens, each of their ranges includes it. With ``round_trip``, also decode the ids into
    ``decoded_bytes`` in the same task.

    Texts are never truncated, and rows are encoded independently, so duplicate rows get identical
    results. Null and empty texts have no tokens, and an empty input gives an empty DataFrame.
    """
    columns = ["token_ids array<int>", "n_tokens long"]
    columns += [_OFFSETS_SCHEMA] * offsets + ["decoded_bytes binary"] * round_trip
    return frames.with_kernel_columns(
        docs_df, Encoder(vocabulary, offsets, round_trip), ", ".join(columns)
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode the ``ids`` column into ``decoded_bytes`` (the exact bytes) and ``decoded_text``.

    In the text, truncated UTF-8 sequences become U+FFFD, as do unknown and null ids. A null or
    empty list gives empty results.
    """

    @F.arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return vocabulary.join(batch)

    rows = rows.withColumn("decoded_bytes", decode_batch(ids))
    return rows.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _presplit_texts(texts: Texts) -> Texts:
    """Split texts at positions where the pre-tokenizer regex is guaranteed to split them too."""
    byte_classes = texts.codes(_BYTE_CLASSES)
    is_visible = (byte_classes <= _SIGN) | (byte_classes == _WIDE)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & is_visible[1:]
    is_boundary[1:-1] |= (
        (byte_classes[:-1] == _LETTER)
        & (byte_classes[1:] != _LETTER)
        & (byte_classes[1:] < _WIDE)
    )
    is_boundary[2:-1] |= (
        is_visible[:-2] & (byte_classes[1:-1] == _BREAK) & is_visible[2:]
    )
    is_boundary[texts.bounds] = True
    return Texts(texts.data, np.flatnonzero(is_boundary))


class Encoder:
    """Encodes the batches of one task, caching token ids to avoid re-encoding repeated segments."""

    def __init__(
        self, vocabulary: Vocabulary, offsets: bool = False, round_trip: bool = False
    ):
        self.vocabulary = vocabulary
        self.offsets = offsets
        self.round_trip = round_trip
        self.token_sizes = pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self.vocabulary.tokenizer()

    def __call__(self, strings: pa.Array) -> dict:
        texts = Texts.of(strings)
        segments = _presplit_texts(texts)
        dict_encoded = segments.to_arrow(pa.string()).dictionary_encode()
        ids_by_segment = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        row_offsets = ids_by_segment.offsets.to_numpy()[
            np.searchsorted(segments.bounds, texts.bounds)
        ]
        ids = lists(row_offsets, ids_by_segment.values)
        results = {"token_ids": ids, "n_tokens": np.diff(row_offsets)}
        if self.offsets:
            byte_offsets = counts_to_offsets(self.token_sizes[ids.values.to_numpy()])
            text_indices = offsets_to_group_ids(row_offsets)
            starts = texts.characters_before(byte_offsets[:-1] + 1, text_indices) - 1
            ends = texts.characters_before(byte_offsets[1:], text_indices)
            results["offsets"] = lists(row_offsets, {"start": starts, "end": ends})
        if self.round_trip:
            results["decoded_bytes"] = self.vocabulary.join(ids)
        return results

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        if self.known.nbytes + self.known_ids.nbytes > MEMO_BYTES:
            self._forget()
        segment_indices = pc.index_in(self.known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(cache_misses)
        )
        self.known = pa.concat_arrays([self.known, cache_misses])
        self.known_ids = pa.concat_arrays([self.known_ids, self._encode(cache_misses)])
        return self.known_ids.take(cache_indices)

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        words = segments.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            ids += self.tokenizer.encode_batch_fast([batch], is_pretokenized=True)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        byte_offsets = counts_to_offsets(self.token_sizes[ids])
        return lists(np.searchsorted(byte_offsets, Texts.of(segments).bounds), ids)
