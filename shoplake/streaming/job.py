"""Base classes and helpers for streaming jobs: triggers, draining and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.session import cached, using_settings
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchId, BatchTable

FLUSH_SECONDS = 30

# For jobs whose state stays small at any volume because it is keyed by topic or time slot.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 2}
# For jobs whose state may exceed executor memory. Each batch checkpoints only its changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    writer: DataStreamWriter, checkpoint: str, flush_seconds: float | None
) -> StreamingQuery:
    """Start a query that triggers every ``flush_seconds``. If None, process the available data and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if flush_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(flush_seconds * 1000)} milliseconds"
    ).start()


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables. ``folder`` holds the checkpoint and the job's own tables.

    Spark replays a batch if it fails before committing it. Every write is therefore keyed by batch ID and
    skipped if it has already been applied.
    """

    output_mode = "append"
    settings: Mapping[str, object] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(
        self, stream: DataFrame, flush_seconds: float | None = FLUSH_SECONDS
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        with using_settings(self.spark, self.settings):
            return start_query(writer, f"{self.folder}/checkpoint", flush_seconds)

    def drain(self, stream: DataFrame) -> Self:
        """Process all pending data and block until it is written."""
        self.start(stream, flush_seconds=None).awaitTermination()
        return self

    def stop(self, query: StreamingQuery, stream: DataFrame) -> None:
        """Stop the running query, then drain any data that has already arrived."""
        query.stop()
        self.drain(stream)

    def _on_batch(self, rows: DataFrame, batch_number: int) -> None:
        batch = BatchId.of_stream(self.spark, batch_number)
        if self.output_mode == "append":
            self.apply(rows, batch)
        else:
            # An aggregation commits its state when its output is evaluated, so cache it to evaluate it exactly once.
            with cached(rows):
                self.apply(rows, batch)


class LiveTable(StreamJob):
    """A streaming job with a single result ``table`` that can be read at any time, including from other sessions."""

    table: BatchTable | AppendOnlyTable

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()
