import os
import threading
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests import made_up
from trendmill.sources.files import Location
from trendmill.sources.tables import stream_table

# Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not SparkConf().contains("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session config until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shuffled_bytes(spark):
    """Provide a function that returns the shuffle bytes written since the test began.

    A background thread polls the shuffle files, because Spark deletes those it no longer needs.
    """
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [*map(Path, block_manager.localDirsString())]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    stop_event = threading.Event()

    def measure_shuffle_bytes() -> int:
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.copy().values())

    def poll_shuffle_files() -> None:
        while not stop_event.wait(0.05):
            measure_shuffle_bytes()

    polling_thread = threading.Thread(target=poll_shuffle_files)
    polling_thread.start()
    yield measure_shuffle_bytes
    stop_event.set()
    polling_thread.join()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small edge-case dataset with ties, duplicates, nulls and malformed records."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


class CommitFailureInjector:
    """Fail each table write once, after its data files are written but before it commits."""

    def __init__(self, monkeypatch):
        self.stopped_at = set()
        original_create_marker = Location.create_marker

        def commit_on_second_attempt(marker: Location) -> None:
            table_uri, marker_name = marker.uri.split("/_commits/")
            write_key = (table_uri, marker_name.split(",")[-1])
            if write_key not in self.stopped_at:
                self.stopped_at.add(write_key)
                raise InterruptedError("simulated stop")
            original_create_marker(marker)

        monkeypatch.setattr(Location, "create_marker", commit_on_second_attempt)

    def retry(self, step):
        """Retry ``step`` after each injected failure until it succeeds."""
        while True:
            failure_count = len(self.stopped_at)
            try:
                return step()
            except Exception as error:
                if (
                    "simulated stop" not in str(error)
                    or len(self.stopped_at) == failure_count
                ):
                    raise


@pytest.fixture
def interruptions(monkeypatch):
    injector = CommitFailureInjector(monkeypatch)
    yield injector
    assert injector.stopped_at, "the test never reached a commit"


@pytest.fixture
def deliver(spark, tmp_path, interruptions):
    """Provide a function that streams batches through ``run`` with injected commit failures.

    After the last batch, it calls ``run`` once more with no new data and returns the result.
    """
    source_dir = tmp_path / "arriving"

    def stream_batches(run, table: str, batches: list[list[dict]]):
        for rows in batches:
            made_up.append_parquet_file(source_dir, table, rows)
            interruptions.retry(
                lambda: run(stream_table(spark, str(source_dir), table))
            )
        return run(stream_table(spark, str(source_dir), table))

    return stream_batches
