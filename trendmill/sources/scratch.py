"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is written there outlives any executor. Each application works in a subfolder of its own,
which is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trendmill.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A SparkContext local property, so that steps started by ``run_concurrently`` inherit it.
_SCOPE_PROPERTY = "trendmill.scratch.scope"

_application_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    if scope_dir := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return scope_dir
    shared_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        _application_folders[key] = (
            Location(spark, shared_dir).application_folder("trendmill").uri
        )
    return _application_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory without creating it."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    Intended for long-running applications. DataFrames materialized in the block must not be used
    after it exits.
    """
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Location(spark, _get_application_folder(spark)).staging_folder() as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir.uri)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    Besides truncating the lineage, this gives Spark accurate size statistics: later joins
    broadcast the result if it is under the broadcast threshold and shuffle it otherwise. Later
    scans also benefit from column pruning, which a cache or an RDD checkpoint would not provide.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
