"""Ingestion from a drop folder whose producers reuse file names.

A file is first *claimed* by moving it to ``processing/<run_id>/<name>``. This frees its name and
gives each delivery a unique path, even if an identical file arrives immediately afterwards. The
file is then ingested and moved to ``finished/`` or ``error/``. Files are never overwritten or
deleted, and every step is safe to retry after an interruption.
"""

import hashlib
import re
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.concurrency import run_concurrently
from trendmill.schemas import LOOKUP_FIELDS, LOOKUP_TOPIC
from trendmill.sources.csv_ranges import open_file_system
from trendmill.sources.drop_folder import (
    FILE_PATTERNS,
    DropFolder,
    list_files,
    name_expression,
)
from trendmill.sources.files import Location
from trendmill.streaming.ingest import FeedIngest, RecordIngest

_DESTINATIONS = ("finished", "error")
_READ_BUFFER_BYTES = 1 << 20


class DropFolderIngestor:
    """Ingests feed and lookup files from ``drop_folder`` into tables and archives under ``out``.

    Both paths must be on the same file system, and ``out`` must not be inside the drop folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        drop_folder: str,
        out: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self._system, self._drop = open_file_system(
            Location(spark, drop_folder).qualified_uri()
        )
        _, self._out = open_file_system(Location(spark, out).qualified_uri())
        if f"{self._out}/".startswith(f"{self._drop}/"):
            raise ValueError(
                "files that are moved into the drop folder would be taken again"
            )
        self._claimed = DropFolder(
            spark, f"{out}/processing", f"{out}/_drops", files_per_batch=files_per_batch
        )
        self.feed = FeedIngest(spark, f"{out}/feed")
        self.lookup = RecordIngest(spark, f"{out}/lookup", LOOKUP_TOPIC, LOOKUP_FIELDS)

    def claim(self) -> None:
        """Move files matching ``FILE_PATTERNS`` to ``processing/``, leaving others in place."""
        name_regex = re.compile("|".join(map(name_expression, FILE_PATTERNS.values())))
        paths = [
            f.path
            for f in list_files(self._system, self._drop)
            if name_regex.match(f.base_name)
        ]
        run_ids = (
            int(entry.base_name)
            for folder in ("processing", *_DESTINATIONS)
            for entry in self._children(f"{self._out}/{folder}")
        )
        run_dir = f"{self._out}/processing/{max(run_ids, default=0) + 1:08d}"
        for path in paths:
            self._move(path, run_dir + path.removeprefix(self._drop))

    def run(self) -> None:
        """Claim new files, ingest all claimed files, and archive each by its ledger status."""
        self.claim()
        files_df = self._claimed.stream()
        run_concurrently(
            self.spark,
            partial(self.feed.run, files_df),
            partial(self.lookup.run, files_df),
        )
        ledger_df = self.feed.ledger.read().union(self.lookup.ledger.read())
        processed_df = (
            self._claimed.listing().join(ledger_df, "file_id").select("path", "status")
        )
        for path, status in processed_df.toLocalIterator():
            self._move(
                path,
                f"{self._out}/{status}{path.removeprefix(f'{self._out}/processing')}",
            )

    def moved_files(self) -> DataFrame:
        """Return the checksum and landed record count of each file in ``finished/`` and ``error/``.

        Each file is read to compute its checksum. ``drop_no`` numbers the deliveries of each file
        name, starting at 1.
        """
        filesystem = self._system

        @F.arrow_udf("string")
        def sha256(paths: pa.Array) -> pa.Array:
            return pa.array(
                [_sha256(filesystem, path) for path in paths.to_pylist()], pa.string()
            )

        file_rows = [
            (
                folder,
                file.base_name,
                file.size,
                file.path,
                f"{self._out}/processing{subpath}",
            )
            for folder in _DESTINATIONS
            for file in list_files(filesystem, f"{self._out}/{folder}")
            for subpath in [file.path.removeprefix(f"{self._out}/{folder}")]
        ]
        files_df = self.spark.createDataFrame(
            file_rows,
            "folder string, file_name string, size_bytes long, now string, path string",
        )
        file_ids_df = self._claimed.backlog.read().select("path", "file_id").distinct()
        landed_dfs = (
            job.landed.read().select("file_id") for job in (self.feed, self.lookup)
        )
        counts_df = (
            reduce(DataFrame.union, landed_dfs)
            .groupBy("file_id")
            .count()
            .join(file_ids_df, "file_id")
        )
        file_stats_df = files_df.withColumn("content_sha256", sha256("now")).join(
            counts_df, "path", "left"
        )
        drop_no = F.row_number().over(Window.partitionBy("file_name").orderBy("path"))
        return file_stats_df.select(
            "file_name",
            drop_no.cast("long").alias("drop_no"),
            "folder",
            "size_bytes",
            "content_sha256",
            F.coalesce("count", F.lit(0)).alias("landed_records"),
        )

    def _children(self, folder: str) -> Sequence[pyarrow.fs.FileInfo]:
        return self._system.get_file_info(
            pyarrow.fs.FileSelector(folder, allow_not_found=True)
        )

    def _move(self, source: str, target: str) -> None:
        if self._system.get_file_info(target).type != pyarrow.fs.FileType.NotFound:
            raise FileExistsError(target)
        self._system.create_dir(target.rpartition("/")[0])
        self._system.move(source, target)


def _sha256(filesystem: pyarrow.fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_file(path) as file:
        while chunk := file.read(_READ_BUFFER_BYTES):
            digest.update(chunk)
    return digest.hexdigest()
