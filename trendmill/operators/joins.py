"""Null-safe many-to-one joins, which treat null as a key value just as ``groupBy`` does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 << 20
# 2^27 bits, enough to stay selective for a few tens of millions of keys.
BLOOM_FILTER_MAX_WORDS = 1 << 21


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the materialized ``df`` fits the limit. A larger one is shuffled."""
    size_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= limit_bytes else df


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, except that null keys match each other.

    Both sides of a null-safe join are reshuffled, even one that was just aggregated on the same
    keys. Adaptive query execution (AQE) needs that plan shape to split a hot key across tasks.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    joined = left.join(right.withColumnsRenamed(key_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_selected_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with a key in ``keys_df``, plus the other ``keys_df`` columns.

    In an inner join Spark would broadcast ``df`` whenever its files are the smaller side, and
    millions of duplicates compress to almost nothing. An outer join prevents that. The filter
    references both sides, because Spark would otherwise rewrite the join as an inner join.
    """
    key_is_null = F.col(keys[0]).isNull()
    joined = null_safe_join(
        df, keys_df.withColumn("_chosen_is_null", key_is_null), keys
    )
    return joined.filter(F.col("_chosen_is_null").eqNullSafe(key_is_null)).drop(
        "_chosen_is_null"
    )


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the rows whose key may be in ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most ``BLOOM_FILTER_MAX_WORDS`` rows. The false
    positive rate grows with the number of keys, but there are no false negatives.
    """
    return _join_bloom_filter(df, keys_df, keys, "inner")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass the Bloom filter and rows that cannot match ``keys_df``.

    The first part uses a semi join, because Spark pushes a later anti join below an inner join.
    """
    possible_matches = _join_bloom_filter(df, keys_df, keys, "left_semi")
    return possible_matches, _join_bloom_filter(df, keys_df, keys, "left_anti")


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_idx = F.pmod("_hash", F.lit(BLOOM_FILTER_MAX_WORDS))
    bitmask = F.expr(
        "shiftleft(1L, int(_hash >> 58)) | shiftleft(1L, int(_hash >> 52))"
    )
    hashed_keys, hashed_rows = (
        x.withColumn("_hash", F.xxhash64(*keys)) for x in (keys_df, df)
    )
    bloom_filter = hashed_keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return hashed_rows.join(F.broadcast(bloom_filter), might_contain, how).drop(
        "_hash", "_word", "_bits"
    )


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` exceeds the auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > threshold
    )
