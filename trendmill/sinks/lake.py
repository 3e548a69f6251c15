"""Data lake files for a topic, loadable by any reader as ``<topic>*/*/<topic>*.<format>``.

    <lake>/videos/partition=3/videos-00000002-5f3a9c1e-0-00000-000.avro

Each batch is staged and committed under ``<lake>/_work/`` before its files are moved into place,
so the topic folder never contains partial files, uncommitted output or duplicate records. If the
moves are interrupted, the next write completes them.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmill.operators.distribution import with_running_total
from trendmill.sinks.commits import DELTA, CommitLog
from trendmill.sources.files import Location, escape_glob
from trendmill.sources.scratch import materialize
from trendmill.sources.tables import FORMATS, empty_dataframe

_TARGET_FILE_KEY = ["partition_no", "file_no"]
_WRITTEN_FILE_PATTERN = re.compile(
    r"/(partition=[^/]*)/file_no=(\d+)/part-(\d+)-[^/]*?\.c(\d+)[^/]*$"
)


class TopicFiles:
    """Snappy files of at most ``records_per_file`` records, in one folder per partition."""

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        topic: str,
        schema: str,
        records_per_file: int,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.topic = topic
        self.records_per_file = records_per_file
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._folder = Location(spark, f"{lake}/{topic}")
        self._work = Location(spark, f"{lake}/_work/{topic}")
        self._log = CommitLog(spark, self._work.uri)

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._log.version()

    def read(self) -> DataFrame:
        """Read only the files matching the topic's glob pattern, as an external reader would."""
        return self._scan().drop("path")

    def summary(self) -> DataFrame:
        """Return each file's number within its partition, record count, offsets and lake ``path``."""
        file_stats_df = (
            self._scan().groupBy("topic", "partition_no", "path").agg(*_offset_stats())
        )
        file_no = F.row_number().over(
            Window.partitionBy("partition_no").orderBy("first_offset")
        )
        return file_stats_df.withColumn("file_no", file_no.cast("long")).select(
            "topic", *_TARGET_FILE_KEY, "records", "first_offset", "last_offset", "path"
        )

    def append(self, records_df: DataFrame, label: str) -> None:
        """Append ``records_df``, unless ``label`` is already committed."""
        self.recover()
        if not self._log.batches_of(label):
            rebalanced_df = records_df.select(self.schema.names).hint(
                "rebalance", "partition_no"
            )
            self._commit(rebalanced_df.withColumn("file_no", F.lit(0)), label)

    def compact(self) -> None:
        """Compact each partition into files of ``records_per_file`` records, in offset order.

        Files that already match the target layout are untouched. Replaced files are archived in
        ``_work/<topic>/replaced/`` before their replacements become visible to readers.
        """
        self.recover()
        keys_df = self._scan().select(
            "partition_no", "record_offset", "path", F.lit(1).alias("one")
        )
        layout_df = with_running_total(
            keys_df, ["partition_no"], ["record_offset"], "one"
        )
        layout_df = layout_df.withColumn(
            "file_no", F.expr(f"before DIV {self.records_per_file}")
        )
        layout_df = materialize(
            layout_df.select(*_TARGET_FILE_KEY, "record_offset", "path"),
            "placed-records",
        )
        overlap_counts = (
            F.count("*").over(Window.partitionBy(*cols))
            for cols in (_TARGET_FILE_KEY, ["path"])
        )
        rewrite_paths_df = materialize(
            layout_df.select(*_TARGET_FILE_KEY, "path")
            .distinct()
            .withColumn("partners", F.greatest(*overlap_counts))
            .filter("partners > 1")
            .select("path")
            .distinct(),
            "replaced-files",
        )
        if not rewrite_paths_df.isEmpty():
            records_df, targets_df = (
                df.join(rewrite_paths_df, "path", "semi")
                for df in (self._scan(), layout_df)
            )
            compacted_df = records_df.join(
                targets_df, ["partition_no", "record_offset"]
            ).repartition(*_TARGET_FILE_KEY)
            self._commit(
                compacted_df, f"compaction-{self.version()}", replaces=rewrite_paths_df
            )

    def recover(self) -> None:
        """Complete any pending file moves from the last commit."""
        last_commit = self._log.last()
        pending_dir = self._work / f"pending/{last_commit and last_commit.batch}"
        part_files = Location(
            self.spark, f"{escape_glob(pending_dir.uri)}/records/*/*/part-*"
        ).matches()
        if part_files and (pending_dir / "replaces").exists():
            replaced_paths_df = self.spark.read.text(
                f"{escape_glob(pending_dir.uri)}/replaces"
            )
            for (path,) in replaced_paths_df.toLocalIterator():
                name = path.partition("/")[2]
                if (self._folder / name).exists():
                    (self._folder / name).move_to(
                        self._work / f"replaced/{last_commit.batch}/{name}"
                    )
        for part_file in part_files:
            partition, *file_numbers = _WRITTEN_FILE_PATTERN.search(part_file).groups()
            name = f"{'-'.join([self.topic, last_commit.batch, *file_numbers])}.{self._format}"
            Location(self.spark, part_file).move_to(
                self._folder / f"{partition}/{name}"
            )

    def _scan(self) -> DataFrame:
        pattern = f"{escape_glob(self._folder.uri)}/*/{self.topic}*.{self._format}"
        if not Location(self.spark, pattern).matches_anything():
            return empty_dataframe(self.spark, self.schema).withColumn(
                "path", F.lit("")
            )
        records_df = (
            self.spark.read.format(FORMATS[self._format])
            .schema(self.schema)
            .load(pattern)
        )
        return records_df.withColumn(
            "path", F.substring_index("_metadata.file_path", "/", -3)
        )

    def _commit(
        self, records_df: DataFrame, label: str, replaces: DataFrame | None = None
    ) -> None:
        batch_id = self._log.next_batch()
        pending_dir = f"{self._work.uri}/pending/{batch_id}"
        (
            records_df.select(
                *self.schema.names, F.col("partition_no").alias("partition"), "file_no"
            )
            .sortWithinPartitions("partition", "file_no", "record_offset")
            .write.format(FORMATS[self._format])
            .options(compression="snappy", maxRecordsPerFile=self.records_per_file)
            .partitionBy("partition", "file_no")
            .save(f"{pending_dir}/records")
        )
        if replaces is not None:
            replaces.write.text(f"{pending_dir}/replaces")
        self._log.commit(batch_id, DELTA, label)
        self.recover()


def _offset_stats() -> list[Column]:
    offset = F.col("record_offset")
    return [
        F.count("*").alias("records"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    ]
