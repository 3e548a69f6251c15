"""From raw documents to the token ids of a clean training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

The corpus folder holds the ``documents``, ``labels`` and ``benchmark`` tables, and TOKENIZER_DIR
points to the vocabulary directory. Each stage is materialized as Parquet in the shared directory,
so losing an executor only reruns that executor's tasks. All stages except the last preserve their
input columns, regardless of column names.

Every stage processes texts without truncation, accepts nulls in any column and returns empty output
for empty input. Duplicate rows are treated identically, except that deduplication keeps only one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trendmill.llm import byte_bpe
from trendmill.llm.decontamination import drop_contaminated
from trendmill.llm.near_duplicates import drop_near_duplicates
from trendmill.llm.secrets import SecretLedger
from trendmill.llm.tables import (
    read_repartitioned_documents,
    read_table,
    read_vocabulary,
)
from trendmill.llm.toxicity import ToxicityModel
from trendmill.session import get_session
from trendmill.sources.scratch import materialize, scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the corpus labels and drop toxic documents. Null and empty texts are kept."""
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return ToxicityModel.fit(*training_dfs).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity over five-word shingles, keeping the lowest id per group.

    Duplicate rows also collapse to one. Null and empty texts never match and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``, keeping all rows. Null and empty texts are unchanged."""
    return SecretLedger(spark, scratch_path(spark, "secret-ledger")).redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a round-trip check for each row. Null and empty texts have no tokens."""
    encoded_df = byte_bpe.encode(
        docs.select("doc_id", "text"), read_vocabulary(), round_trip=True
    )
    round_trip_expr = (
        "decoded_bytes = cast(coalesce(text, '') AS binary) AS decodes_to_text"
    )
    return encoded_df.selectExpr("doc_id", "n_tokens", "token_ids", round_trip_expr)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir``."""
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output", help="a Parquet folder that does not exist yet")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus_folder).write.parquet(arguments.output)
