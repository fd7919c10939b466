"""Streaming sessionization: group each customer's page views into visits with a 30-minute inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from shoplake.functions.times import floor_div, to_micros
from shoplake.operators.frames import with_valid_event_time, union_by_name
from shoplake.operators.ranges import build_overlap_filter
from shoplake.operators.skew import join_stored, apply_with_skew_split
from shoplake.session import cached, lazily_cached
from shoplake.sources.store import BatchId, BatchTable, KeyedTable
from shoplake.streaming.job import LiveTable

_VISIT_KEY = ["customer_id", "slot", "started_at"]


class CustomerVisits(LiveTable):
    """Incrementally maintains visits from a stream of page views. Late views extend or merge existing visits.

    Views are aggregated once, by customer, visit and product. A slot is a time bucket as wide as the inactivity
    ``gap``, so it never contains two visits and skewed customers can be sessionized from per-slot aggregates.
    A continuously active shared account is therefore never shuffled to a single task, as it would be with
    ``session_window``, which would also have to drop late views.

    Visits and their products are stored sorted by start slot. Each micro-batch reads only those near the slots
    it has views for, so its cost scales with the lateness of those views rather than the size of the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        key_ddl = "customer_id string, slot bigint, started_at timestamp_ntz"
        metrics_ddl = (
            "last_slot bigint, ended_at timestamp_ntz, views bigint, products bigint"
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/visits",
            f"{key_ddl}, {metrics_ddl}",
            _VISIT_KEY,
            sort_by="slot",
        )
        self._products = BatchTable(
            spark,
            f"{folder}/products",
            f"{key_ddl}, product_id string",
            lambda df: df.distinct(),
            sort_by="slot",
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("slot", "last_slot")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_valid_event_time(stream.filter("customer_id IS NOT NULL")).select(
            "customer_id",
            self._slot("event_time").alias("slot"),
            "product_id",
            col("event_time").alias("started_at"),
            col("event_time").alias("ended_at"),
            lit(1).alias("views"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if not self.table.pending([batch_id]):
            return
        with lazily_cached(batch_df) as new_views, cached(
            self._visits_near(new_views)
        ) as existing:
            # Each stored visit contributes one interval with its view count, plus one row per product with null views.
            activity = union_by_name(
                [
                    new_views,
                    existing.drop("last_slot", "products"),
                    self._products_of(existing),
                ]
            )
            with lazily_cached(
                apply_with_skew_split(
                    activity, ["customer_id"], self._per_visit_and_product
                )
            ) as totals:
                # Write products first so that a retry after a failure between the writes recomputes the same visits.
                self._products.add(
                    totals.filter("NOT stored")
                    .select(*_VISIT_KEY, "product_id")
                    .dropna(),
                    batch_id,
                )
                visits = totals.groupBy(*_VISIT_KEY).agg(
                    F.max("ended_at").alias("ended_at"),
                    F.sum("views").alias("views"),
                    count("product_id").alias("products"),
                )
                self.table.upsert(
                    visits.withColumn("last_slot", self._slot("ended_at")),
                    batch_id,
                    delete=existing,
                )

    def _slot(self, time_col: str) -> Column:
        return floor_div(
            to_micros(col(time_col)), self._gap // timedelta(microseconds=1)
        )

    def _visits_near(self, new_views: DataFrame) -> DataFrame:
        """Read the visits that ``new_views`` could extend or merge. Visits only grow, so no later version is missed."""
        if self.table.is_new():
            return self.table.read()
        overlaps = build_overlap_filter(
            new_views.selectExpr("slot - 1", "slot + 1"), "slot", 1, through="last_slot"
        )
        customers = new_views.select("customer_id").distinct()
        return self.table.read(
            lambda visits: visits.filter(overlaps).join(
                customers, "customer_id", "left_semi"
            )
        )

    def _products_of(self, visits: DataFrame) -> DataFrame:
        if self._products.is_new():
            return self._products.read()
        overlaps = build_overlap_filter(visits.select("slot", "slot"), "slot", 1)
        return self._products.read(
            lambda products: products.filter(overlaps).join(
                visits, _VISIT_KEY, "left_semi"
            )
        )

    def _per_visit_and_product(self, activity: DataFrame, is_skewed: bool) -> DataFrame:
        """Aggregate end time and views by visit and product. ``stored`` flags pairs that are already persisted."""
        if is_skewed:
            slot_key = ["customer_id", "slot"]
            intervals = activity.groupBy(*slot_key).agg(*_time_range_aggs())
            sessionized = join_stored(
                activity,
                self._with_visit(intervals).select(*slot_key, "visit"),
                slot_key,
            )
        else:
            sessionized = self._with_visit(activity)
        flagged = sessionized.withColumn(
            "stored", expr("views IS NULL AND started_at = visit")
        )
        return _aggregate_activity(
            flagged.withColumns(
                {"slot": self._slot("visit"), "started_at": col("visit")}
            )
        )

    def _with_visit(self, intervals: DataFrame) -> DataFrame:
        """Add a ``visit`` column with the start time of the visit that each activity interval belongs to."""
        window = Window.partitionBy("customer_id").orderBy("started_at")
        last_seen = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        visit_start = when(
            col("started_at") <= last_seen + lit(self._gap), None
        ).otherwise(col("started_at"))
        return intervals.withColumn("visit", visit_start).withColumn(
            "visit", F.max("visit").over(window)
        )


def _time_range_aggs() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    aggs = F.sum("views").alias("views"), bool_or("stored").alias("stored")
    return activity.groupBy("customer_id", "slot", "product_id").agg(
        *_time_range_aggs(), *aggs
    )
