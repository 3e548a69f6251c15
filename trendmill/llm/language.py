"""Language identification using cross-parsing entropy.

If a text parses into c longest-match phrases against a language's m-byte reference text, encoding
it takes about c log m bits. The language with the minimum description length is predicted.
"""

import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.llm.arrays import Texts, counts_to_offsets, group_sums
from trendmill.llm.cross_parsing import SEPARATOR_BYTE, SuffixAutomaton
from trendmill.llm.training import Sample, sample_by_label, fit_on_executor

UNDETERMINED = "und"
_PASSAGE_BYTES = 256


class LanguageModel(NamedTuple):
    """Language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        language_bytes: int = 1 << 16,
        max_rows: int = 4000,
        max_bytes: int = 16 << 20,
    ) -> "LanguageModel":
        """Fit on up to ``max_rows`` and ``max_bytes`` of ``docs`` with an id, text and ``lang``.

        Each language retains at most ``language_bytes`` of distinct passages drawn from all its
        sampled texts. A task needs about 250 bytes of memory per retained byte.
        """
        sample = sample_by_label(
            docs, docs, "lang", max_rows, max_bytes, on=("doc_id", "lang")
        )
        references = (
            fit_on_executor(sample, partial(_build_reference_texts, language_bytes))
            or {}
        )
        return cls(
            {
                language: SuffixAutomaton(text)
                for language, text in references.items()
                if text
            }
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and its ``entropy`` in bits per byte.

        Texts are never truncated and rows are processed independently, so duplicate rows get
        identical results. Ties are broken by language name. Null texts and texts without letters
        are labelled ``und`` with score 0 and null entropy, as are all texts if the model is empty.
        Empty input returns an empty DataFrame.
        """
        has_letter = frames.text().rlike(r"\p{L}") & F.lit(bool(self.automata))
        schema = "lang_pred string, score double, entropy double"
        return frames.with_kernel_columns(docs, self._identify, schema, has_letter)

    def _identify(self, strings: pa.Array, has_letter: pa.Array) -> dict:
        texts = _normalise_texts(strings)
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        costs = [
            a.count_phrases(texts) * np.log2(a.size + 256)
            for a in self.automata.values()
        ]
        bits = np.array(costs or [np.zeros(len(strings))])
        min_bits = bits.min(axis=0)
        labels = np.array([*self.automata, UNDETERMINED], object)
        return {
            "lang_pred": labels[np.where(is_scorable, bits.argmin(axis=0), -1)],
            "score": is_scorable / np.exp2(min_bits - bits).sum(axis=0),
            "entropy": pa.array(
                min_bits / np.maximum(np.diff(texts.bounds), 1), mask=~is_scorable
            ),
        }


def _build_reference_texts(language_bytes: int, sample: Sample) -> dict[str, bytes]:
    references = {}
    for language in sorted(set(sample.labels)):
        texts = _normalise_texts(sample.texts.filter(sample.labels == language))
        passages = {
            text[start : start + _PASSAGE_BYTES]
            for text in texts.to_arrow(pa.binary()).to_pylist()
            for start in range(0, len(text), _PASSAGE_BYTES)
        }
        shuffled = sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
        references[language] = bytes([SEPARATOR_BYTE]).join(shuffled)[:language_bytes]
    return references


def _normalise_texts(strings: pa.Array) -> Texts:
    """Normalise to single-spaced lower-case words so that formatting and digits are ignored."""
    letters = Texts.of(strings).letters()
    codes = letters.codes()
    is_letter = codes != ord(" ")
    follows_letter = np.append(False, is_letter)
    follows_letter[letters.bounds] = False
    keep_mask = is_letter | follows_letter[:-1]
    return Texts(
        codes[keep_mask].tobytes(),
        counts_to_offsets(group_sums(keep_mask, letters.bounds, np.int64)),
    )
