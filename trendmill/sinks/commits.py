"""Commit log backed by marker files: ``<table>/_commits/<version>/<batch>,<kind>,<label>``."""

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from trendmill.sources.files import Location, escape_glob

# DELTA adds to earlier batches, FULL supersedes them all, and MERGED supersedes all but the base.
DELTA, FULL, MERGED = "delta", "full", "merged"


class Commit(NamedTuple):
    batch: str
    kind: str
    label: str


class CommitLog:
    """Tracks commits by listing all markers once, then checking only for the next version."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._folder = Location(spark, f"{table}/_commits")
        self._commits: dict[int, Commit] = {}
        self._version_of: dict[str, int] = {}
        self._next = 0

    def version(self) -> int:
        """Load any new markers and return the number of commits."""
        while markers := self._markers(f"{self._next:08d}" if self._next else "*"):
            for marker in markers:
                *_, version, file_name = marker.split("/")
                batch_id, kind, label = map(unquote, file_name.split(","))
                self._version_of[label] = int(version)
                self._commits[int(version)] = Commit(batch_id, kind, label)
            self._next = int(version) + 1
        return self._next

    def last(self) -> Commit | None:
        return self._commits.get(self.version() - 1)

    def batches_of(self, label: str) -> list[str]:
        """Return a list containing the batch committed under ``label``, or an empty list."""
        self.version()
        return (
            [self._commits[self._version_of[label]].batch]
            if label in self._version_of
            else []
        )

    def live_batches(self, before: str | None = None) -> list[str]:
        """Return the table's current batches, or those preceding the commit labelled ``before``."""
        end_version = self.version()
        batch_ids = []
        seen_merged = False
        for version in reversed(range(self._version_of.get(before, end_version))):
            batch_id, kind, _ = self._commits[version]
            if kind == FULL or version == 0:
                return [batch_id, *reversed(batch_ids)]
            if not seen_merged:
                batch_ids.append(batch_id)
                seen_merged = kind == MERGED
        return []

    def next_batch(self) -> str:
        """Generate a batch id for the next write, unique to each attempt."""
        return f"{self.version():08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch_id: str, kind: str, label: str) -> None:
        version = batch_id.partition("-")[0]
        (
            self._folder / f"{version}/{batch_id},{kind},{quote(label, safe='')}"
        ).create_marker()

    def _markers(self, version: str) -> list[str]:
        return Location(
            self._spark, f"{escape_glob(self._folder.uri)}/{version}/*"
        ).matches()
