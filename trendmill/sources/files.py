"""File utilities for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Location:
    """A file or folder on a Hadoop-compatible file system (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matches_anything(self) -> bool:
        """Return whether this location, treated as a glob pattern, matches any file or folder."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the sorted paths."""
        return self._paths(self._fs.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted names in this folder, or an empty list if it does not exist."""
        paths = self._paths(self._fs.listStatus(self._path)) if self.exists() else []
        return [path.rpartition("/")[2] for path in paths]

    def create_marker(self) -> None:
        """Create an empty file, which is atomic on every file system. Fails if it exists."""
        self._fs.create(self._path, False).close()

    def concatenate(self, parts: Iterable["str | tuple[Location, int]"]) -> None:
        """Create a file from strings and ``(file, byte offset)`` pairs, streaming file contents."""
        copy_bytes = self._java("org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path, False)) as target:
            for part in parts:
                if isinstance(part, str):
                    target.write(part.encode())
                    continue
                file, start_offset = part
                with closing(self._fs.open(file._path)) as source:
                    source.seek(start_offset)
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)

    def set_time(self, epoch_seconds: int) -> None:
        """Set the modification time, in seconds since the Unix epoch."""
        self._fs.setTimes(self._path, 1000 * epoch_seconds, -1)

    def move_to(self, target: "Location") -> None:
        """Move to ``target``, creating parent folders as needed. Fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def application_folder(self, prefix: str) -> "Location":
        """Create a subfolder that is deleted when the Spark application ends."""
        folder = self._new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a temporary subfolder, hidden from Spark's readers and deleted on context exit."""
        folder = self._new_folder("_staging")
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def _new_folder(self, prefix: str) -> "Location":
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(folder._path)
        return folder

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)

    def _paths(self, statuses) -> list[str]:
        """Return the sorted paths of ``statuses``, fetching them all from the JVM in one call."""
        if not statuses:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(joined.split("\0"))
