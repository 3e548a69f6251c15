"""File-based tables with exactly-once batch writes.

A table is a standard partitioned folder whose last partition column is the batch id::

    <table>/trending_month=2023-01/batch=00000002-5f3a9c1e/part-....snappy.parquet
    <table>/_commits/00000002/00000002-5f3a9c1e,delta,<label>

A write is committed once its empty marker file exists. Readers ignore uncommitted writes, so an
interrupted job leaves the last committed state readable. Writes are idempotent per label. Files
are never overwritten or deleted. Only one writer at a time is supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from trendmill.operators.joins import (
    exceeds_broadcast_threshold,
    null_safe_join,
    split_by_bloom_filter,
)
from trendmill.sinks.commits import DELTA, FULL, MERGED, CommitLog
from trendmill.sources.files import Location, escape_glob
from trendmill.sources.tables import empty_dataframe

_BATCH_COLUMN = "batch"
_DELETED_COLUMN = "deleted"
_REWRITE_THRESHOLD_RATIO = 0.25


class StoredTable:
    """Base class providing the file layout, commit log and read logic for all table types."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        compression: str | None = None,
    ):
        """``rebalance`` shuffles partitioned writes to coalesce small partitions into few files and
        split large ones across tasks. Without it, every task writes one file per partition.
        ``compression`` overrides the session's Parquet codec.
        """
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._file_schema = self.schema
        self._partition_by = list(partition_by)
        self._rebalance = rebalance and bool(partition_by)
        self._compression = compression
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table has never been written."""
        return self._log.version()

    def has(self, label: str) -> bool:
        """Return whether a batch with this label is committed."""
        return bool(self._log.batches_of(label))

    def last_label(self) -> str | None:
        """Return the label of the latest batch, if any."""
        return last_commit.label if (last_commit := self._log.last()) else None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the batch labelled ``before``.

        The returned DataFrame is a snapshot and is unaffected by later commits.
        """
        return self._rows(self._log.live_batches(before)).select(*self.schema.names)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the batch ``label``."""
        return self._rows(self._log.batches_of(label)).select(*self.schema.names)

    def compact(self) -> None:
        """Rewrite the current rows as one batch, so that readers can skip all earlier ones."""
        self._write(
            self._rows(self._log.live_batches()), f"compaction-{self.version()}", FULL
        )

    def _rows(self, batch_ids: Sequence[str]) -> DataFrame:
        return self._scan(batch_ids)

    def _folders(self, pattern: Location) -> list[str]:
        """Return glob patterns selecting which of the matching batch folders to read."""
        return [pattern.uri] if pattern.matches_anything() else []

    def _scan(self, batch_ids: Sequence[str]) -> DataFrame:
        """Read the data files of the given batches, using a glob to exclude unrelated files."""
        schema = StructType(
            [*self._file_schema, StructField(_BATCH_COLUMN, StringType())]
        )
        partition_globs = [f"{name}=*" for name in self._partition_by]
        pattern = "/".join(
            [
                escape_glob(self.path),
                *partition_globs,
                f"{_BATCH_COLUMN}={{{','.join(batch_ids)}}}",
            ]
        )
        folders = self._folders(Location(self.spark, pattern)) if batch_ids else []
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders, pathGlobFilter="part-*")

    def _write(self, df: DataFrame, label: str, kind: str) -> None:
        if self.has(label):
            return
        batch_id = self._log.next_batch()
        df = df.select(*self._file_schema.names)
        if self._rebalance:
            df = df.hint("rebalance", *self._partition_by)
        writer = df.withColumn(_BATCH_COLUMN, F.lit(batch_id)).write.mode("append")
        writer = writer.partitionBy(*self._partition_by, _BATCH_COLUMN)
        writer.parquet(self.path, compression=self._compression)
        self._log.commit(batch_id, kind, label)


class AppendTable(StoredTable):
    """An unkeyed table that supports batch appends and full overwrites."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless ``label`` is already committed."""
        self._write(df, label, DELTA)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with ``df``, unless ``label`` is already committed."""
        self._write(df, label, FULL)


class PartitionTable(StoredTable):
    """A table with dynamic partition overwrite semantics. Readers skip superseded files."""

    def replace_partitions(self, df: DataFrame, label: str) -> None:
        """Replace the partitions present in ``df``, unless ``label`` is already committed."""
        self._write(df, label, DELTA)

    def _folders(self, pattern: Location) -> list[str]:
        latest_by_partition = {
            folder.rpartition("/")[0]: folder for folder in pattern.matches()
        }
        return [escape_glob(folder) for folder in latest_by_partition.values()]


class KeyedTable(StoredTable):
    """A merge-on-read table with upserts by key. A key may have several rows, and may be null.

    An upsert writes only the incoming keys, so its cost scales with the batch rather than the
    table. Readers exclude superseded rows with one anti join against the delta batches' keys.
    After ``max_batches`` upserts, the deltas are merged into one batch. The full table is rewritten
    only once they reach a quarter of the base batch's size. If their keys may be too large to
    broadcast, a Bloom filter lets nearly all unchanged rows bypass the join, so that reads do not
    shuffle the table.

    By default, later batches supersede earlier ones. With ``sequence_by``, a higher value in that
    column supersedes a lower one, and rows with an equal value are kept alongside the stored rows.
    Writers to such a table must filter their rows with ``unless_outdated``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_batches: int = 16,
        sequence_by: str = _BATCH_COLUMN,
        rebalance: bool = True,
    ):
        super().__init__(spark, path, schema, partition_by, rebalance=rebalance)
        self.keys = list(keys)
        self._max_batches = max_batches
        self._sequence = F.col(sequence_by)
        self._file_schema = StructType(
            [*self.schema, StructField(_DELETED_COLUMN, BooleanType())]
        )

    def upsert(
        self, df: DataFrame, label: str, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, writing rows that match ``delete_where`` as tombstones.

        The write is skipped if ``label`` is already committed.
        """
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._write(df.withColumn(_DELETED_COLUMN, is_deleted), label, DELTA)
        base_batch, *delta_batches = self._log.live_batches()
        if len(delta_batches) < self._max_batches:
            return
        if (
            self._scan(delta_batches).count()
            >= _REWRITE_THRESHOLD_RATIO * self._scan([base_batch]).count()
        ):
            self.compact()
        else:
            merged_df = self._unless_replaced(
                self._scan(delta_batches), self._scan(delta_batches[1:])
            )
            self._write(merged_df, f"compaction-{self.version()}", MERGED)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        return self._with_keys_of(df, self.read())

    def unless_outdated(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose key is already stored with a higher ``sequence_by`` value.

        ``df`` is scanned twice. If it is materialized and small, only the stored rows with matching
        keys are shuffled.
        """
        stored_df = self._with_keys_of(df, self._scan(self._log.live_batches()))
        return self._unless_replaced(df, stored_df)

    def replaced_by(self, label: str) -> DataFrame:
        """Return the rows that were current until the batch ``label`` superseded them.

        Uses one join rather than two, since only then can adaptive execution split a skewed key.
        """
        prior_batches = self._log.live_batches(before=label)
        target_batches = self._log.batches_of(label)
        is_target_batch = F.col(_BATCH_COLUMN).isin(target_batches)
        max_sequence_df = (
            self._with_keys_of(
                self._scan(target_batches), self._scan(prior_batches[1:])
            )
            .unionByName(self._scan(target_batches))
            .groupBy(*self.keys)
            .agg(
                F.max(F.when(~is_target_batch, self._sequence)).alias("before"),
                F.max(F.when(is_target_batch, self._sequence)).alias("after"),
            )
        )
        was_current = F.col("before").isNull() | (F.col("before") <= self._sequence)
        is_replaced = was_current & (F.col("after") > self._sequence)
        stored_df = self._scan(prior_batches).filter(~F.col(_DELETED_COLUMN))
        return null_safe_join(
            stored_df, max_sequence_df, self.keys, "left_semi", is_replaced
        ).select(*self.schema.names)

    def accumulate(
        self,
        changes_df: DataFrame,
        label: str,
        maxima: Sequence[str] = (),
        delete_where: Column | None = None,
    ) -> None:
        """Add ``changes_df`` (one row per key) to the stored totals, using max for ``maxima``."""
        if self.version():
            value_cols = [name for name in self.schema.names if name not in self.keys]
            agg_exprs = [
                (F.max if name in maxima else F.sum)(name).alias(name)
                for name in value_cols
            ]
            changes_df = (
                changes_df.unionByName(self.matching(changes_df))
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        self.upsert(changes_df, label, delete_where)

    def _rows(self, batch_ids: Sequence[str]) -> DataFrame:
        df = self._scan(batch_ids).filter(~F.col(_DELETED_COLUMN))
        deltas_df = self._scan(batch_ids[1:])
        if len(batch_ids) < 2 or not exceeds_broadcast_threshold(deltas_df):
            return self._unless_replaced(df, deltas_df)
        candidates_df, unmatched_df = split_by_bloom_filter(df, deltas_df, self.keys)
        return unmatched_df.unionByName(self._unless_replaced(candidates_df, deltas_df))

    def _with_keys_of(self, keys_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return null_safe_join(
            stored_df, keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def _unless_replaced(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        max_sequence_df = other_df.groupBy(*self.keys).agg(
            F.max(self._sequence).alias("newest")
        )
        return null_safe_join(
            df,
            max_sequence_df,
            self.keys,
            "left_anti",
            F.col("newest") > self._sequence,
        )
