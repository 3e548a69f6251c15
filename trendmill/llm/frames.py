"""DataFrame helpers that add computed columns to documents while preserving their other columns."""

import ctypes
import platform
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

# Vectorised text processing uses dozens of bytes of memory per input byte, so keep slices small.
SLICE_BYTES = 1 << 20

# Takes one Arrow array per input column (text first) and returns the result columns by name.
Kernel = Callable[..., Mapping[str, object]]


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, a key shared by all exact duplicates."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_bytes``, without splitting any text."""
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _apply_kernel(
    kernel: Kernel, columns: list[pa.Array], arrow_type: pa.StructType
) -> Iterator[pa.Array]:
    for row_slice in iter_batch_slices(columns[0]):
        results = kernel(*(column[row_slice] for column in columns))
        arrays = [pa.array(results[field.name], field.type) for field in arrow_type]
        yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))


def with_kernel_columns(
    docs: DataFrame, kernel: Kernel, schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns computed by ``kernel``, one value per row, without a shuffle.

    Only the text and ``extra_cols`` are transferred from the JVM to Python.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _apply_kernel(kernel, batch.flatten(), arrow_type)
        release_memory()

    temp_col = temp_column_name()
    return _flatten_struct(
        docs.withColumn(temp_col, compute(F.struct(text(), *extra_cols))), temp_col
    )


def flat_map_kernel(
    docs: DataFrame, kernel: Kernel, schema: str, *extra_cols: Column
) -> DataFrame:
    """Apply ``kernel`` to the text and ``extra_cols``, producing zero or more rows per document."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                pa.RecordBatch.from_struct_array,
                _apply_kernel(kernel, batch.columns, arrow_type),
            )

    return docs.select(text().alias("text"), *extra_cols).mapInArrow(compute, schema)


def join_null_safe(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``docs`` with null-safe equality, adding its non-key columns.

    ``join_keys`` maps each key column of ``lookup_df`` to the matching expression on ``docs``.
    """
    temp_col = temp_column_name()
    left_keys, right_keys = ([temp_column_name() for _ in join_keys] for _ in range(2))
    values = F.struct(
        *(column for column in lookup_df.columns if column not in join_keys)
    )
    # Precompute the join keys so that text needed only to derive them is not shuffled.
    left = docs.withColumns(dict(zip(left_keys, join_keys.values())))
    right = lookup_df.select(*join_keys, values).toDF(*right_keys, temp_col)
    conditions = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_keys, right_keys)]
    joined = left.join(right, conditions, how).drop(*left_keys, *right_keys)
    return _flatten_struct(joined, temp_col) if temp_col in joined.columns else joined


def filter_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows for which ``transform`` of the text satisfies ``condition``."""
    row_col = temp_column_name()
    return (
        transform(docs.select("text", F.struct("*").alias(row_col)))
        .where(condition)
        .select(f"{row_col}.*")
    )


def replace_text(docs: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace the text in rows matching ``condition`` and update ``n_chars`` if present."""
    docs = docs.withColumn("text", F.when(condition, new_text).otherwise(F.col("text")))
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs
    return docs.withColumn(
        "n_chars", F.when(condition, F.length("text")).otherwise(F.col("n_chars"))
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
