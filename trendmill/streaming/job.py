"""Base class for streaming jobs: output directory, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendmill.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Incrementally updates the tables under ``folder`` from a stream.

    On restart, Spark replays the unfinished micro-batch with the same label. The tables skip
    labels they have already committed, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and projections to the stream.

        They can only be pushed down to the scan from here, because a micro-batch's plan is fixed.
        """
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the tables with one prepared micro-batch. Must be idempotent."""

    def start(
        self, stream_df: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval_seconds`` if set, else ``availableNow``."""
        trigger = (
            {"processingTime": f"{interval_seconds} seconds"}
            if interval_seconds
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_labelled)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def _apply_labelled(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so include the query id to keep labels unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            self.apply(batch_df, f"{query_id}-{batch_id}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across a micro-batch's writes. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
