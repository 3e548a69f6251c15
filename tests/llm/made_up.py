"""Synthetic text generators and DataFrame helpers for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "...!?",
    "12 34",
    "\x00\x01 \x1c\x7f",
    "İstanbul ǅ ß ÉÉ\u00a0ΑΣ\u2003\u0085 ",
    "日本語の文。次の文！😀👩‍👩‍👧 \ufeff\U0010ffff",
    "z" * 5000,
]


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> list:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def make_random_text(rng: random.Random, count: int, **options) -> str:
    return " ".join(words(rng, count, **options))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = make_random_text(rng, 1)
    return " ".join(tokens)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from (id, text) pairs or plain texts, which use their index as the id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add the named columns, plus one with a dot in its name, all set to the literal "mine"."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*column_names.split(), "odd.name"]}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def table(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(
    corpus_dir: Path, docs: list = (), labels: list = (), benchmark: list = ()
) -> str:
    """Write a corpus of (id, text), (id, quality, toxic) and (id, text) rows with no embeddings."""
    long_type = pa.int64()
    int_type = pa.int32()
    string_type = pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, "xx", None, text and len(text) or 0)
                for doc_id, text in docs
            ],
        ),
        "labels": (
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
            labels,
        ),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark),
        "embeddings": ({"vec_id": long_type, "embedding": pa.list_(pa.float32())}, []),
    }
    for name, (columns, rows) in tables.items():
        arrow_table = pa.Table.from_pylist(
            [dict(zip(columns, r)) for r in rows], pa.schema(columns)
        )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
