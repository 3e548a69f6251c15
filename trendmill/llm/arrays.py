"""Vectorised helpers for byte ranges, word splitting and hashing over an Arrow batch of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_table(func) -> bytes:
    """Build a ``bytes.translate`` table by applying ``func`` to each of the 256 bytes."""
    return bytes(func(bytes([value])) for value in range(256))


def _build_two_byte_letter_table() -> np.ndarray:
    """Build a lookup table for two-byte UTF-8 characters.

    Letters and marks map to lowercase if that is also two bytes. Non-letters map to spaces.
    """
    table = np.arange(1 << 16, dtype=">u2").view(np.uint8).reshape(-1, 2)
    for character in map(chr, range(0x80, 0x800)):
        is_letter = unicodedata.category(character)[0] in "LM"
        replacement = character.lower().encode() if is_letter else b"  "
        if len(replacement) == 2:
            table[int.from_bytes(character.encode())] = list(replacement)
    return table


_TWO_BYTE_LETTERS = _build_two_byte_letter_table()
NOT_SPACE = make_byte_table(lambda byte: not byte.isspace())
_ASCII_LETTERS = make_byte_table(
    lambda byte: ord(byte.lower() if byte.isalpha() or not byte.isascii() else b" ")
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 output function."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each group of values delimited by ``offsets``. Empty groups sum to 0."""
    non_empty_groups = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    sums[non_empty_groups] = np.add.reduceat(
        values, offsets[non_empty_groups], dtype=sums.dtype
    )
    return sums


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array | dict) -> pa.ListArray:
    """Build an Arrow array with one list per group. A dict of columns produces lists of structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class Runs(NamedTuple):
    """Ranges over concatenated texts. Ranges ``bounds[i]:bounds[i + 1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_runs(
    labels: np.ndarray, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> Runs:
    """Find maximal runs of the same non-zero label, split at text offsets and ``split_points``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    np.not_equal(labels[1:], labels[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    if split_points is not None:
        is_boundary[split_points] = True
    run_offsets = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[run_offsets[:-1]] != 0)
    starts = run_offsets[nonzero_runs]
    return Runs(starts, run_offsets[nonzero_runs + 1], np.searchsorted(starts, offsets))


class Texts(NamedTuple):
    """A batch of texts in one UTF-8 buffer. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(bytes((data or b"")[offsets[0] : offsets[-1]]), offsets - offsets[0])

    def to_arrow(self, arrow_type: pa.DataType) -> pa.Array:
        """Convert the texts to an Arrow string or binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(arrow_type, len(self.bounds) - 1, buffers)

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as uint8, optionally translated by a table from ``make_byte_table``."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def words(self, byte_classes: bytes = NOT_SPACE) -> Runs:
        """Return the byte ranges of same-class runs, splitting on ASCII whitespace by default."""
        return find_runs(self.codes(byte_classes), self.bounds)

    def lower_ascii(self) -> "Texts":
        return Texts(self.data.lower(), self.bounds)

    def letters(self) -> "Texts":
        """Lowercase letters and replace digits, punctuation and emoji with spaces.

        Byte offsets are preserved.
        """
        codes = self.codes(_ASCII_LETTERS).copy()
        lead_positions = np.flatnonzero(codes >= 0xC0)
        prefixes = (
            codes[lead_positions].astype(np.uint16) << 8 | codes[lead_positions + 1]
        )
        codes[lead_positions], codes[lead_positions + 1] = _TWO_BYTE_LETTERS[prefixes].T
        # U+2000 to U+303F and U+1F000 to U+1FFFF: punctuation, symbols and emoji.
        for min_prefix, max_prefix, num_bytes in (
            (0xE280, 0xE380, 3),
            (0xF09F, 0xF09F, 4),
        ):
            symbol_starts = lead_positions[
                (prefixes >= min_prefix) & (prefixes <= max_prefix)
            ]
            codes[symbol_starts[:, None] + np.arange(num_bytes)] = ord(" ")
        return Texts(codes.tobytes(), self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        sizes = ends - starts
        head_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = splitmix64(head_blocks + sizes.astype(np.uint64) * _GOLDEN_GAMMA)
        long_ranges = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_ranges] - 1) // 8
        tail_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        remaining = np.repeat(sizes[long_ranges], tail_counts) - tail_offsets
        tail_blocks = (
            blocks[np.repeat(starts[long_ranges], tail_counts) + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_ranges] += group_sums(
            splitmix64(tail_blocks + splitmix64(tail_offsets)),
            counts_to_offsets(tail_counts),
        )
        return hashes

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Count the code points that start before each byte position in the corresponding text."""
        continuation_positions = np.flatnonzero(self.codes() & 0xC0 == 0x80)
        char_offsets = self.bounds - np.searchsorted(
            continuation_positions, self.bounds
        )
        return (
            positions
            - np.searchsorted(continuation_positions, positions)
            - char_offsets[text_indices]
        )

    def character_spans(self, words: Runs, spans: Runs) -> dict[str, np.ndarray]:
        """Convert ``spans`` over ``words`` to ``start`` and ``end`` code point offsets."""
        text_indices = offsets_to_group_ids(spans.bounds)
        return {
            "start": self.characters_before(words.starts[spans.starts], text_indices),
            "end": self.characters_before(words.ends[spans.ends - 1], text_indices),
        }
