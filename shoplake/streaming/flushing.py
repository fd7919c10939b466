"""Group each consumer's deliveries into write batches using size- and time-based flush triggers."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    octet_length,
)

from shoplake.functions.times import MINUTE, floor_div, from_micros, to_micros
from shoplake.operators.frames import union_by_name
from shoplake.operators.lag import PARTITION_KEY
from shoplake.operators.ordered import running
from shoplake.operators.skew import broadcast_if_small, join_stored
from shoplake.session import checkpointed
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchId, BatchTable
from shoplake.sources.tables import SCHEMAS, create_empty_df
from shoplake.streaming.flush_points import find_flushes
from shoplake.streaming.job import FLUSH_SECONDS, LiveTable
from shoplake.streaming.landing import BATCH_SIZE

UNKNOWN_OWNER = "unknown"

_DELIVERY_ORDER = ["consumed_at", *PARTITION_KEY, "msg_offset"]
_DELIVERY_SCHEMA = "consumed_at timestamp_ntz, topic string, partition_id bigint, msg_offset bigint, payload string"


class WriteBatches(LiveTable):
    """Stores each payload with the consumer flush that writes it. Micro-batches must arrive in time order.

    A consumer flushes all its buffers when one topic reaches ``batch_size`` records, or otherwise when a delivery
    arrives at least ``interval`` after its last flush. ``owners`` is the path of a ``partition_owners`` table.

    Row numbering, flush detection and flush assignment are parallelized across tasks for high-volume consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        owners: str | None = None,
        batch_size: int = BATCH_SIZE,
        interval: timedelta = timedelta(seconds=FLUSH_SECONDS),
    ):
        super().__init__(spark, folder)
        self._owners = owners
        self._find_flushes = partial(
            find_flushes,
            size=batch_size,
            interval=interval // timedelta(microseconds=1),
        )
        flush_schema = "instance_id string, flush_no bigint, flushed_at timestamp_ntz, reason string"
        self.table = AppendOnlyTable(
            spark, f"{folder}/batches", f"{flush_schema}, {_DELIVERY_SCHEMA}"
        )
        # State holds the buffered deliveries, plus one null-payload row per consumer with its flush count and clock.
        state_schema = (
            f"instance_id string, flush_no bigint, clock bigint, {_DELIVERY_SCHEMA}"
        )
        self._state = BatchTable(spark, f"{folder}/buffers", state_schema)

    def read(self) -> DataFrame:
        """Return record and byte counts per consumer, flush and topic. The payloads are in ``table``."""
        batches = self.table.read().groupBy(
            "instance_id", "flush_no", "topic", "flushed_at", "reason"
        )
        return batches.agg(
            count("*").alias("records"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("payload IS NOT NULL").select(*_DELIVERY_ORDER, "payload")

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        if not self._state.pending([batch]):
            return
        consumers, buffered = self._stored_state()
        micros = to_micros(col("consumed_at"))
        pending = buffered.unionByName(self._with_owner(rows)).withColumn(
            "one", lit(1).cast("bigint")
        )
        numbered = running(
            pending,
            ["instance_id"],
            _DELIVERY_ORDER,
            floor_div(micros, MINUTE),
            "one",
            F.sum,
        )
        deliveries = checkpointed(
            numbered.withColumnRenamed("running", "position").drop("one")
        )

        timeline = deliveries.select(
            "instance_id", "position", "topic", micros.alias("micros")
        )
        flushes = checkpointed(
            self._find_flushes(join_stored(timeline, consumers, ["instance_id"]))
        )
        flush_positions = flushes.withColumn(
            "position", expr("explode(sequence(first_position, last_position))")
        )
        assigned = deliveries.join(flush_positions, ["instance_id", "position"], "left")
        self._store(
            assigned.filter("reason IS NOT NULL").withColumn(
                "flushed_at", from_micros(col("clock"))
            ),
            batch,
        )
        unflushed = assigned.filter("reason IS NULL").select(*buffered.columns)
        self._state.replace(
            union_by_name([_get_latest_flushes(consumers, flushes), unflushed]), batch
        )

    def flush_rest(self) -> Self:
        """Flush all remaining buffered deliveries. Call after the input has ended and been drained."""
        consumers, buffered = self._stored_state()
        batch = self._state.next_batch("stop")
        latest_ts = F.max("consumed_at").over(Window.partitionBy("instance_id"))
        remaining = buffered.join(consumers, "instance_id", "left").withColumns(
            {
                "flush_no": expr("coalesce(flush_no, 0) + 1"),
                "flushed_at": latest_ts,
                "reason": lit("stop"),
            }
        )
        self._store(remaining, batch)
        self._state.replace(
            _get_latest_flushes(
                consumers, remaining.withColumn("clock", to_micros(col("flushed_at")))
            ),
            batch,
        )
        return self

    def _stored_state(self) -> tuple[DataFrame, DataFrame]:
        state = self._state.read()
        consumers = state.filter("payload IS NULL").select(
            "instance_id", "flush_no", "clock"
        )
        return consumers, state.filter("payload IS NOT NULL").drop("flush_no", "clock")

    def _store(self, flushed: DataFrame, batch: BatchId) -> None:
        rows = flushed.select(
            "instance_id",
            "flush_no",
            "flushed_at",
            "reason",
            *_DELIVERY_ORDER,
            "payload",
        )
        partitioned = rows.repartition("instance_id", "flush_no")
        self.table.add(
            partitioned.sortWithinPartitions(
                "instance_id", "flush_no", "topic", *_DELIVERY_ORDER
            ),
            batch,
        )

    def _with_owner(self, deliveries: DataFrame) -> DataFrame:
        """Add the ``instance_id`` assigned to each delivery's partition as of ``consumed_at``."""
        schema = SCHEMAS["partition_owners"]
        owners = (
            self.spark.read.schema(schema).parquet(self._owners)
            if self._owners
            else create_empty_df(self.spark, schema)
        )
        valid_until = lead("assigned_at").over(
            Window.partitionBy(*PARTITION_KEY).orderBy("assigned_at")
        )
        assignments = broadcast_if_small(owners.withColumn("until", valid_until)).alias(
            "term"
        )
        join_condition = expr(
            "term.topic = delivery.topic AND term.partition_id = delivery.partition_id"
            " AND assigned_at <= consumed_at AND (until IS NULL OR consumed_at < until)"
        )
        owner = coalesce("instance_id", lit(UNKNOWN_OWNER)).alias("instance_id")
        return (
            deliveries.alias("delivery")
            .join(assignments, join_condition, "left")
            .select("delivery.*", owner)
        )


def _get_latest_flushes(*flushes: DataFrame) -> DataFrame:
    by_consumer = union_by_name(flushes).groupBy("instance_id")
    return by_consumer.agg(
        F.max("flush_no").alias("flush_no"), max_by("clock", "flush_no").alias("clock")
    )
