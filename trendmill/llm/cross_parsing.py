"""Cross-parse texts into the longest phrases found in a reference text (Ziv and Merhav, 1993)."""

from functools import cached_property

import numpy as np

from trendmill.llm.arrays import Texts, group_sums

# This byte never occurs in valid UTF-8, so it always terminates a phrase.
SEPARATOR_BYTE = 0xFF
_LANE_BYTES, _RUN_UP_BYTES = 256, 48


class SuffixAutomaton:
    """The minimal automaton for matching any substring of ``text`` (Blumer et al., 1985)."""

    def __init__(self, text: bytes):
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = transitions[state][byte]
            if lengths[next_state] > lengths[state] + 1:
                transitions.append(dict(transitions[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = len(transitions) - 1
                while state >= 0 and transitions[state][byte] == next_state:
                    transitions[state][byte] = suffix_links[last]
                    state = suffix_links[state]
        self.size = len(text)
        self._states = len(transitions)
        edges = [
            (s, b, t)
            for s, outgoing in enumerate(transitions)
            for b, t in outgoing.items()
            if b != SEPARATOR_BYTE
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3).T

    def count_phrases(self, texts: Texts) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each text.

        A byte that is absent from the reference text counts as its own phrase.

        The input is split into fixed-size chunks (lanes), and each step is vectorised across them.
        A chunk's start state is predicted from the preceding bytes, and the chunk is reparsed if
        the previous one ends in a different state.
        """
        byte_to_column, table, phrase_start_offset = self._parser
        joined = np.insert(texts.codes(), texts.bounds[:-1], SEPARATOR_BYTE)
        padded = np.pad(
            joined, (0, -len(joined) % _LANE_BYTES), constant_values=SEPARATOR_BYTE
        )
        symbols = np.frombuffer(padded.tobytes().translate(byte_to_column), np.uint8)
        symbols = symbols.reshape(-1, _LANE_BYTES).T.copy()

        def parse_chunks(
            states: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            is_phrase_start = np.empty(rows.shape, bool)
            for row, row_mask in zip(rows, is_phrase_start):
                states = table.take(states + row)
                np.greater_equal(states, phrase_start_offset, out=row_mask)
            return states, is_phrase_start

        predicted_states, _ = parse_chunks(
            np.zeros(symbols.shape[1], np.int32), symbols[-_RUN_UP_BYTES:]
        )
        start_states = np.roll(predicted_states, 1)
        end_states, is_phrase_start = parse_chunks(start_states, symbols)
        while (
            mispredicted := np.append(False, start_states[1:] != end_states[:-1])
        ).any():
            chunk_ids = np.flatnonzero(mispredicted & ~np.roll(mispredicted, 1))
            start_states[chunk_ids] = end_states[chunk_ids - 1]
            end_states[chunk_ids], is_phrase_start[:, chunk_ids] = parse_chunks(
                start_states[chunk_ids], symbols[:, chunk_ids]
            )
        offsets = texts.bounds + np.arange(len(texts.bounds))
        return (
            group_sums(is_phrase_start.T.ravel()[: len(joined)], offsets, np.int64) - 1
        )

    @cached_property
    def _parser(self) -> tuple[bytes, np.ndarray, int]:
        """Build the byte-to-column map, dense transition table and first phrase-start state offset.

        A mismatch starts a new phrase. Each state is encoded as the offset of its row. States
        reached after a phrase's first byte are duplicated at the end of the table, so the offset
        alone shows whether a new phrase has started.
        """
        sources, symbols, targets = self._edges
        alphabet = np.unique(symbols)
        width = len(alphabet) + 1
        byte_to_column = np.zeros(256, np.uint8)
        byte_to_column[alphabet] = np.arange(1, width)
        table = np.empty((self._states + width, width), np.int32)
        table[:] = width * (self._states + np.arange(width))
        table[sources, byte_to_column[symbols]] = width * targets
        table[self._states + 1 :] = table[table[0, 1:] // width]
        return byte_to_column.tobytes(), table.ravel(), width * self._states
