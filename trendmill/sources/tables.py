"""Readers for the input tables. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from trendmill import schemas
from trendmill.sources.files import Location, escape_glob

# The tables in a data directory. Each is a Parquet file or directory named <table>.parquet.
TABLE_SCHEMAS = {
    "trending_feed": schemas.RAW_FEED_SCHEMA,
    "category_titles": schemas.LOOKUP_SCHEMA,
    "feed_updates": schemas.FEED_UPDATE_SCHEMA,
    "spool_files": schemas.SPOOL_FILE_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
}

# Spark data source names for self-describing file formats. Spark 4.1 ships the Avro source but
# registers its short name only with the optional spark-avro package, hence the class name.
FORMATS = {
    "parquet": "parquet",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "orc": "orc",
    "json": "json",
}

BATCH_BYTES_PER_CORE = 1 << 30


def read_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the raw feed from a path or glob pattern, with all columns as strings."""
    return (
        spark.read.format(FORMATS[file_format])
        .schema(schemas.RAW_FEED_SCHEMA)
        .load(path)
    )


def read_lookup(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the category lookup from a path or glob pattern."""
    return (
        spark.read.format(FORMATS[file_format]).schema(schemas.LOOKUP_SCHEMA).load(path)
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit for one micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and limits the micro-batch size.

    Unless ``files_per_batch`` is set, each batch is limited to ``BATCH_BYTES_PER_CORE`` per core.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", max_batch_bytes(spark))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``table`` from ``data_dir``, picking up Parquet files as they are added."""
    path = table_path(data_dir, table)
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return (
        file_stream(spark, files_per_batch).schema(TABLE_SCHEMAS[table]).parquet(path)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
