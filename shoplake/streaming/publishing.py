"""Streaming ingestion: validate each event and publish it to its topic or the dead-letter queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoplake.events import DEAD_LETTER
from shoplake.operators.messages import route_events
from shoplake.operators.validation import validate
from shoplake.session import cached
from shoplake.sources.broker import Broker
from shoplake.sources.store import BatchId, BatchTable
from shoplake.streaming.job import StreamJob


class PublishedCounts(BatchTable):
    """Total events ``produced`` and ``failed`` per topic and event type, across all runs of the job in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "topic string, event_type string, produced bigint, failed bigint"
        super().__init__(spark, f"{folder}/counts", schema, _sum_counts)


class PublishingJob(StreamJob):
    """Publishes a stream of ``raw_events``. Its ``counts`` can be read at any time and include each batch once."""

    def __init__(self, spark: SparkSession, broker: Broker, folder: str):
        super().__init__(spark, folder)
        self._broker = broker
        self.counts = PublishedCounts(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return route_events(validate(stream))

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        rejected = (col("topic") == DEAD_LETTER.topic).cast("bigint")
        outcomes = rows.withColumns(
            {"event_type": col("kind"), "produced": 1 - rejected, "failed": rejected}
        )
        with cached(rows):
            self._broker.send(rows, batch, self.folder)
            self.counts.add(_sum_counts(outcomes), batch)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic", "event_type").agg(
        *(F.sum(name).alias(name) for name in ("produced", "failed"))
    )
