"""Readers for the corpus tables and the tokenizer vocabulary.

Each table is a Parquet file or directory named ``<table>.parquet`` with at least these columns:

* ``documents``: ``doc_id``, ``text`` and, for training language identification, ``lang``;
* ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of documents;
* ``benchmark``: ``item_id`` and ``text``;
* ``embeddings``: ``vec_id`` and ``embedding``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from trendmill.llm.byte_bpe import Vocabulary
from trendmill.sources.files import Location
from trendmill.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for expensive per-document processing.

    A single file may contain just one row group, which would run as a single task, so it is
    repartitioned. A table stored as a directory keeps its input partitioning.
    """
    docs = read_table(spark, data_dir, "documents")
    if not Location(spark, table_path(data_dir, "documents")).is_file():
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``RANK_FILE`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return Vocabulary.from_ranks(os.path.join(folder, RANK_FILE))
