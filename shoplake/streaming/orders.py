"""Live views of the orders on the message stream: hourly revenue and shipment status."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from shoplake.events import ORDER_PLACED, ORDER_SHIPPED
from shoplake.functions.times import (
    HOUR,
    floor_time,
    from_micros,
    parse_time,
    to_micros,
)
from shoplake.functions.values import (
    pushdown_barrier,
    is_finite,
    json_number,
    json_string,
    line_revenue,
)
from shoplake.operators.frames import with_json_object
from shoplake.operators.ranges import build_overlap_filter
from shoplake.operators.skew import join_lookup
from shoplake.session import cached
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchId, BatchTable, KeyedTable
from shoplake.streaming.job import LARGE_STATE_SETTINGS, LiveTable


class HourlyRevenue(LiveTable):
    """Maintains order metrics per event hour and category, and routes late arrivals to ``late_orders``.

    Each hourly window closes ``grace`` after it ends. Lateness is based on each order's own arrival time rather
    than a watermark, so the metrics do not depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, folder)
        self._open_for = timedelta(hours=1) + grace
        self.table = BatchTable(
            spark,
            f"{folder}/figures",
            "hour_start timestamp_ntz, category string, order_count bigint, revenue double, late_orders bigint",
            merge=_sum_hourly_metrics,
        )
        self.late_orders = AppendOnlyTable(
            spark,
            f"{folder}/late_orders",
            "partition_id bigint, msg_offset bigint, consumed_at timestamp_ntz, hour_start timestamp_ntz,"
            " category string, price double, quantity double, payload string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_schema = "STRUCT<category VARIANT, price VARIANT, quantity VARIANT, timestamp STRING>"
        order = struct(
            parse_time(col("event.timestamp")).alias("placed_at"),
            json_string(col("event.category")).alias("category"),
            json_number(col("event.price")).alias("price"),
            json_number(col("event.quantity")).alias("quantity"),
        )
        return (
            with_json_object(
                stream.filter(col("topic") == ORDER_PLACED.topic), event_schema
            )
            .withColumn("placed", pushdown_barrier(order))
            .select("partition_id", "msg_offset", "consumed_at", "placed.*", "payload")
            .dropna()
            .filter(is_finite(col("price")) & is_finite(col("quantity")))
            .withColumn("hour_start", floor_time(col("placed_at"), HOUR))
            .withColumn(
                "late", col("consumed_at") >= col("hour_start") + lit(self._open_for)
            )
            .withColumn("payload", expr("IF(late, payload, NULL)"))
            .drop("placed_at")
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(rows):
            self.late_orders.add(
                rows.filter("late").drop("late").hint("rebalance"), batch
            )
            metrics = rows.select(
                "hour_start",
                "category",
                expr("bigint(NOT late) AS order_count"),
                when(col("late"), 0.0).otherwise(line_revenue()).alias("revenue"),
                expr("bigint(late) AS late_orders"),
            )
            self.table.add(_sum_hourly_metrics(metrics), batch)


def _sum_hourly_metrics(figures: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("order_count", "revenue", "late_orders")
    )
    return figures.groupBy("hour_start", "category").agg(*sums)


class OrderShipmentMatch(LiveTable):
    """Maintains each order's status: shipped within the ``deadline``, overdue, or still waiting.

    Stream time is the latest arrival time on any topic. Events may arrive out of order: unmatched shipments are
    retained, and a late duplicate of an order with an earlier timestamp moves its deadline earlier.

    The cost of a batch scales with its size. Spark's state store keeps three timestamps per order: placement, first
    shipment and last shipment. These determine the match unless the order has shipments both before and after its
    placement; only then are the stored shipments in its time range read. Overdue status is derived from stream
    time when the table is read.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(hours=12),
    ):
        super().__init__(spark, folder)
        # All stored times are in microseconds.
        self._deadline = deadline // timedelta(microseconds=1)
        schema = "order_id string, placed bigint, shipped bigint"
        self.table = KeyedTable(spark, f"{folder}/orders", schema, ["order_id"])
        self._shipments = BatchTable(
            spark,
            f"{folder}/shipments",
            "order_id string, shipped bigint",
            merge=lambda df: df.distinct(),
            sort_by="shipped",
        )
        self._clock = BatchTable(
            spark, f"{folder}/clock", "arrived bigint", _latest_arrival
        )

    def read(self) -> DataFrame:
        (stream_time,) = _latest_arrival(self._clock.read()).first()
        is_overdue = col("placed") + self._deadline < lit(stream_time)
        return self.table.read().select(
            "order_id",
            from_micros(col("placed")).alias("placed_at"),
            from_micros(col("shipped")).alias("shipped_at"),
            when(isnotnull("shipped"), "shipped")
            .when(is_overdue, "overdue")
            .otherwise("waiting")
            .alias("status"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        topic, event_time = col("topic"), col("time")
        payload = when(
            topic.isin(ORDER_PLACED.topic, ORDER_SHIPPED.topic), col("payload")
        )
        parsed = with_json_object(
            stream.withColumn("payload", payload),
            "STRUCT<order_id VARIANT, timestamp STRING>",
        )
        # Keep messages from other topics, with a null order ID, because they advance stream time.
        events = parsed.withColumn(
            "time", pushdown_barrier(to_micros(parse_time(col("event.timestamp"))))
        ).select(
            json_string(col("event.order_id")).alias("order_id"),
            when(topic == ORDER_PLACED.topic, event_time).alias("placed"),
            when(topic == ORDER_SHIPPED.topic, event_time).alias("shipment"),
            to_micros(col("consumed_at")).alias("arrived"),
        )
        # Each shipment is aggregated into its order's row (where ``shipped`` is null) and also gets its own row.
        return (
            events.withColumn(
                "shipped", expr("explode(array_distinct(array(NULL, shipment)))")
            )
            .groupBy("order_id", "shipped")
            .agg(
                F.min("placed").alias("placed"),
                F.min("shipment").alias("first_shipment"),
                F.max("shipment").alias("last_shipment"),
                F.max("arrived").alias("arrived"),
            )
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self._shipments.add(rows.select("order_id", "shipped").dropna(), batch)
        orders = rows.drop("shipped").dropna(subset=["order_id", "placed"])
        ambiguous = orders.filter(
            "first_shipment < placed AND placed <= last_shipment"
        ).select("order_id", "placed")
        in_range = build_overlap_filter(
            ambiguous.select("placed", col("placed") + self._deadline), "shipped", HOUR
        )
        stored_shipments = self._shipments.read(lambda df: df.filter(in_range))
        matched = join_lookup(stored_shipments, ambiguous, ["order_id"]).dropna()
        candidates = orders.selectExpr(
            "order_id", "placed", "first_shipment AS shipped"
        ).unionByName(matched)
        self.table.upsert(
            candidates.groupBy("order_id", "placed").agg(
                self._first_in_time().alias("shipped")
            ),
            batch,
        )
        self._clock.add(_latest_arrival(rows), batch)

    def _first_in_time(self) -> Column:
        shipped = col("shipped")
        placed = col("placed")
        return F.min(when(shipped.between(placed, placed + self._deadline), shipped))


def _latest_arrival(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("arrived").alias("arrived"))
