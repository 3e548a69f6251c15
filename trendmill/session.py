"""Spark session settings. These affect performance only; results are the same in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for non-interactive jobs that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session() -> SparkSession:
    """Return the active session, or create one with ``STARTUP_SETTINGS``."""
    builder = SparkSession.builder.appName("trendmill").config(map=STARTUP_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def tuned_settings(spark: SparkSession) -> dict[str, str]:
    """Return runtime settings tuned for this library's jobs."""
    return {
        # Snapshots join wide readings with narrow keys. Use a shuffled hash join to avoid sorting
        # the readings when adaptive execution finds every key partition within this threshold.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # List a drop folder with a few tasks per core rather than with one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
