"""Per-document token counts for flat, unindexed token files.

Each file is an array of little-endian token ids with a separator id after every document. Files
are split into blocks that tasks scan independently. A prefix scan over the block summaries then
computes each block's number of preceding documents and the start offset of its first document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path`` (a URI) and ``length`` for files in a directory or glob, without reading them."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in ``files``, which has ``path`` and ``length`` (bytes) columns.

    Returns one row per document with ``path``, its zero-based ``position`` and ``first_token`` in
    the file, ``n_tokens`` excluding the separator, and whether it is ``terminated`` by a separator.

    Documents may span any number of blocks. Consecutive separators produce an empty document.
    Tokens after the last separator form an unterminated document, and a truncated final id is
    ignored. Empty files, files with a null path or length, and empty input produce no rows. Files
    are deduplicated by path, and extra columns are ignored.

    Tasks read byte ranges through ``pyarrow.fs``, which must be able to open the URIs.
    """
    if (
        token_bytes not in (1, 2, 4, 8)
        or not 0 <= separator < 256**token_bytes
        or block_tokens < 1
    ):
        raise ValueError(
            "ids take 1, 2, 4 or 8 bytes, the separator is one, and blocks hold some"
        )
    file_sizes = materialize(
        files.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(F.floor(F.max("length") / token_bytes).alias("file_tokens"))
        .filter("file_tokens > 0"),
        "token-files",
    )
    n_blocks = (
        file_sizes.agg(F.sum(F.ceil(F.col("file_tokens") / block_tokens))).first()[0]
        or 0
    )
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = materialize(
        file_sizes.withColumn("block", F.explode(block_starts))
        .repartition(n_tasks, "path", "block")
        .mapInArrow(
            partial(_find_document_boundaries, separator, token_bytes, block_tokens),
            "path string, file_tokens long, block long, ends array<long>",
        ),
        "token-blocks",
    )

    window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "block",
        F.coalesce(F.sum(F.size("ends")).over(window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max(F.array_max("ends")).over(window), F.lit(-1)).alias(
            "last_end"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("last_end")), 1, F.size("ends")
    )
    extents = F.arrays_zip(previous_ends.alias("after"), F.col("ends").alias("end"))
    documents = blocks.join(block_offsets, ["path", "block"]).select(
        "path",
        "file_tokens",
        "documents_before",
        F.posexplode(extents).alias("number", "extent"),
    )
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("number")).alias("position"),
        (F.col("extent.after") + 1).alias("first_token"),
        (F.col("extent.end") - F.col("extent.after") - 1).alias("n_tokens"),
        (F.col("extent.end") < F.col("file_tokens")).alias("terminated"),
    )


def _find_document_boundaries(
    separator: int,
    token_bytes: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``ends``: the file-relative token offsets at which documents end within each block."""
    for batch in batches:
        for row_idx, (uri, file_tokens, start) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            n_tokens = min(block_tokens, file_tokens - start)
            file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as file:
                data = file.read_at(n_tokens * token_bytes, start * token_bytes)
            token_ids = np.frombuffer(data, f"<u{token_bytes}", n_tokens)
            ends = start + np.flatnonzero(token_ids == separator)
            if start + n_tokens == file_tokens and token_ids[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield batch.slice(row_idx, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )
