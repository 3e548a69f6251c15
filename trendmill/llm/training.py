"""What the learned operators share: a bounded sample of labelled texts, and an optimiser."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.sources.scratch import materialize

_SAMPLING_BUCKETS = 1 << 52


class Sample(NamedTuple):
    """Texts in random order. A weight says for how many labelled rows its text stands."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    notes: list

    @classmethod
    def of(cls, table: pa.Table) -> "Sample":
        table = table.sort_by([("_lot", "ascending"), ("_label", "ascending")])
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        labels = table["_label"].to_numpy()
        _, kind_of, counts = np.unique(labels, return_inverse=True, return_counts=True)
        weights = table["_class_size"].to_numpy() / counts[kind_of]
        return cls(
            table["text"].combine_chunks(), labels, weights, table["_note"].to_pylist()
        )


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    on: Sequence[str] = ("doc_id",),
    note: str | None = None,
) -> DataFrame:
    """At most ``max_rows`` whole texts with ``max_bytes`` in all, evenly from each kind of label.

    ``labels`` holds the columns ``on`` and ``label``, which has few distinct values. Rows with a
    null there or a null text are left out, and repeated rows count once. The draw depends on the
    rows alone and not on their order. Only the texts that were drawn are shuffled. ``note`` names
    a further column of ``labels`` that is to come along.
    """
    labels = labels.select(
        *on, F.col(label).alias("_label"), F.col(note or label).alias("_note")
    )
    labels = labels.dropna(subset=[*on, "_label"]).distinct()
    sizes = dict(labels.groupBy("_label").count().collect())
    if not sizes:
        return docs.select("text").limit(0)

    # Scaled by the size of their class, the lots of all classes come up equally often.
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[
        F.col("_label")
    ]
    lot = F.pmod(F.xxhash64(*on), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS * size
    drawn = labels.withColumn("_lot", lot).orderBy("_lot", "_label").limit(max_rows)
    fitting = docs.filter(F.octet_length("text") <= max_bytes // len(sizes))
    texts = materialize(
        fitting.select(*on, frames.text().alias("text"))
        .join(F.broadcast(drawn), list(on))
        .groupBy("_lot", "_label")
        .agg(F.min("text").alias("text"), F.min("_note").alias("_note")),
        "training-sample",
    )
    room = max_bytes
    for lot, length in sorted(texts.select("_lot", F.octet_length("text")).collect()):
        room -= length
        if room < 0:
            texts = texts.filter(F.col("_lot") < lot)
            break
    return texts.withColumn("_class_size", size)


def fit_on_executor(sample: DataFrame, fit: Callable[[Sample], object]):
    """What ``fit`` makes of a ``labelled_sample``, as arrays and built-in values; None if empty.

    It runs in a task, because it takes many times the memory of the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            fitted = fit(Sample.of(pa.Table.from_batches(batches)))
            frames.release_memory()
            yield pa.record_batch({"fitted": [pickle.dumps(fitted)]})

    rows = sample.coalesce(1).mapInArrow(run, "fitted binary").collect()
    return pickle.loads(rows[0].fitted) if rows else None


def adagrad(
    parameters: np.ndarray,
    batches: Sequence,
    gradient: Callable[[np.ndarray, object], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> np.ndarray:
    """Descend with AdaGrad (Duchi, Hazan and Singer, 2011), cycling through the ``batches``.

    ``gradient`` returns the distinct positions that a batch touches, and the loss's slope there.
    """
    squares = np.ones_like(parameters)
    for batch in islice(cycle(batches), steps):
        touched, slope = gradient(parameters, batch)
        squares[touched] += slope**2
        parameters[touched] -= rate * slope / np.sqrt(squares[touched])
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
