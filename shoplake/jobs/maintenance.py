"""Tables derived from the lake, and the jobs that update them incrementally by arrival day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    row_number,
    struct,
)

from shoplake.functions.times import (
    ARRIVAL_COLUMNS,
    arrival_day,
    arrival_hour,
    arrived_on,
    raw_event_date,
    event_time,
    partition_values,
)
from shoplake.functions.values import line_revenue
from shoplake.operators.frames import union_by_name
from shoplake.operators.sketches import daily_customer_sketches
from shoplake.operators.skew import plan_salting
from shoplake.session import using_settings
from shoplake.sources.lake import Lake
from shoplake.sources.outputs import replace_partitions
from shoplake.sources.store import BatchId, BatchTable, KeyedTable
from shoplake.sources.tables import SCHEMAS

# Approximate size of one event in a compressed Parquet file and in a shuffle.
_BYTES_PER_ROW = 32
_SHUFFLED_BYTES_PER_ROW = 3 * _BYTES_PER_ROW


def arrival_days(df: DataFrame) -> list[date]:
    """Return the distinct arrival days of a lake table in ascending order."""
    days_df = df.select(*ARRIVAL_COLUMNS[:3]).distinct().select(arrival_day())
    return sorted(day for (day,) in days_df.collect())


def compact(df: DataFrame, path: str, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Deduplicate a lake table, write it as Parquet partitioned by ``event_date``, and return the result.

    Rows are duplicates if all event columns match. The earliest arrival is kept, and ``deliveries`` counts the
    occurrences. Rows without an event time go to the null partition. A rerun overwrites the entire output.

    Duplicates share a date, so one shuffle handles both deduplication and output partitioning. ``df`` is scanned once
    beforehand to detect skewed dates that need more than one task.
    """
    event_cols = df.drop(*ARRIVAL_COLUMNS, "deliveries", "event_date").columns
    arrival_cols = (
        value.alias(name)
        for name, value in zip(ARRIVAL_COLUMNS, partition_values(col("landed")))
    )
    events_df = df.select(
        *event_cols,
        event_time().cast("date").alias("event_date"),
        arrival_hour().alias("landed"),
        lit(1).alias("deliveries"),
    )
    salt_plan = plan_salting(
        events_df,
        "event_date",
        event_cols,
        target_file_bytes // _SHUFFLED_BYTES_PER_ROW,
    )
    if salt_plan.crowded is not None:
        skewed_groups = events_df.filter(salt_plan.crowded).groupBy(
            *event_cols, "event_date"
        )
        preaggregated_df = skewed_groups.agg(
            F.min("landed").alias("landed"), count("*").alias("deliveries")
        )
        events_df = events_df.filter(~salt_plan.crowded).unionByName(preaggregated_df)
    # Putting the date first lets the writer skip its own sort.
    window = Window.partitionBy("event_date", "_task", *event_cols).orderBy(
        asc_nulls_last("landed")
    )
    deliveries = F.sum("deliveries").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    deduplicated_df = (
        events_df.withColumn("_task", salt_plan.task)
        .repartitionById(salt_plan.tasks, "_task")
        .withColumns({"deliveries": deliveries, "_copy": row_number().over(window)})
        .filter("_copy = 1")
        .select(*event_cols, *arrival_cols, "deliveries", "event_date")
    )
    rows_per_file = max(1, target_file_bytes // _BYTES_PER_ROW)
    with using_settings(
        df.sparkSession,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_file_bytes},
    ):
        return replace_partitions(
            deduplicated_df,
            path,
            "event_date",
            covered=None,
            maxRecordsPerFile=rows_per_file,
        )


class CurrentOrders:
    """Maintains the latest version of each order across amendments, redeliveries and late-arriving rows.

    The row with the latest event time is kept. Ties are broken by latest arrival, then by greatest values, so
    the result is independent of batch order. Rows with a null ``order_id`` go to ``unidentified``.
    """

    _VERSION = (
        "event_time timestamp_ntz, landed timestamp_ntz, quantity int, price double,"
        " customer_id string, product_id string, category string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"order_id string, version struct<{self._VERSION}>, rows_seen bigint"
        self._versions = BatchTable(
            spark, f"{folder}/current", schema, merge=self._newest
        )
        self.unidentified = BatchTable(
            spark, f"{folder}/unidentified", SCHEMAS["orders_placed"]
        )

    def merge(self, orders_df: DataFrame, days: Sequence[date]) -> None:
        """Merge orders for the given complete arrival days in one step, skipping days already merged."""
        pending_df, batch_ids = _get_unprocessed_rows(
            self.unidentified, orders_df, days
        )
        self.unidentified.add(
            pending_df.filter("order_id IS NULL").hint("rebalance"), *batch_ids
        )

        pending_df, batch_ids = _get_unprocessed_rows(self._versions, orders_df, days)
        version = struct(
            event_time().alias("event_time"),
            arrival_hour().alias("landed"),
            *("quantity", "price", "customer_id", "product_id", "category"),
        )
        versions_df = pending_df.filter("order_id IS NOT NULL").withColumns(
            {"version": version, "rows_seen": lit(1)}
        )
        self._versions.add(self._newest(versions_df), *batch_ids)

    def read(self) -> DataFrame:
        """Return the latest version of each order."""
        fields = (
            "customer_id",
            "product_id",
            "category",
            "quantity",
            "price",
            "event_time",
        )
        return self._versions.read().select(
            "order_id", *(f"version.{name}" for name in fields), "rows_seen"
        )

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy("order_id").agg(
            F.max("version").alias("version"), F.sum("rows_seen").alias("rows_seen")
        )


class DailyVolume:
    """The daily sales report, stored as sums and counts so that late-arriving orders can update earlier days."""

    _SUMS = ("order_count", "revenue", "price_sum", "price_count")

    def __init__(self, spark: SparkSession, folder: str):
        self._groups = BatchTable(
            spark,
            folder,
            "order_date string, category string, order_count bigint, revenue double, price_sum double,"
            " price_count bigint, change_kind string",
        )

    def merge(self, orders_df: DataFrame, days: Sequence[date]) -> None:
        """Merge orders for the given complete arrival days, reading only those that are not already merged."""
        pending_df, batch_ids = _get_unprocessed_rows(self._groups, orders_df, days)
        updates_df = pending_df.groupBy(
            raw_event_date().alias("order_date"), "category"
        ).agg(
            count("*").alias("order_count"),
            F.sum(line_revenue()).alias("revenue"),
            F.sum("price").alias("price_sum"),
            count("price").alias("price_count"),
        )
        # After the union, only existing rows have a non-null change_kind.
        change_kind = expr(
            "CASE count(change_kind) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END"
        )
        merged_df = (
            union_by_name([self._groups.read(), updates_df])
            .groupBy("order_date", "category")
            .agg(
                *(F.sum(name).alias(name) for name in self._SUMS),
                change_kind.alias("change_kind"),
            )
        )
        self._groups.replace(merged_df, *batch_ids)

    def read(self) -> DataFrame:
        """Return the report, with each row's ``change_kind`` from the last merge."""
        return self._groups.read().selectExpr(
            *("order_date", "category", "order_count", "revenue"),
            "try_divide(price_sum, price_count) AS avg_price",
            "change_kind",
        )


class CustomerSketches:
    """Stores one sketch of active customers per arrival day, for use by ``sketches.rolling_customers``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._days = KeyedTable(
            spark,
            folder,
            "land_date date, event_count bigint, customers binary",
            ["land_date"],
        )

    def store(self, *dfs: DataFrame) -> None:
        """Compute and upsert a sketch for each arrival day in ``dfs``, replacing any existing one for that day."""
        self._days.upsert(daily_customer_sketches(*dfs), self._days.next_batch("store"))

    def read(self) -> DataFrame:
        """Return the stored sketches, one row per day."""
        return self._days.read()


# Tables updated by ``merge_day``, keyed by folder name.
DAILY_TABLES = {
    "current-orders": CurrentOrders,
    "daily-volume": DailyVolume,
    "customer-sketches": CustomerSketches,
}


def merge_day(lake: Lake, day: date, folder: str) -> None:
    """Merge one arrival day into the ``DAILY_TABLES`` under ``folder``. The day must have ended in UTC."""
    if day >= datetime.now(UTC).date():
        raise ValueError(
            f"Rows can still arrive on {day}, and a day is merged only once."
        )
    lake.refresh()
    orders_df, views_df = (
        lake.table(name).filter(arrived_on([day]))
        for name in ("orders_placed", "page_views")
    )
    current, volume, sketches = (
        table_cls(lake.spark, f"{folder}/{name}")
        for name, table_cls in DAILY_TABLES.items()
    )
    # Don't mark a day without orders as processed, so that it can still be merged after a backfill.
    if not orders_df.isEmpty():
        current.merge(orders_df, [day])
        volume.merge(orders_df, [day])
    sketches.store(orders_df, views_df)


def _get_unprocessed_rows(
    table: BatchTable, df: DataFrame, days: Sequence[date]
) -> tuple[DataFrame, list[BatchId]]:
    """Return the rows and batch ids for the ``days`` that ``table`` has not yet processed."""
    batch_ids = table.pending([BatchId(day.isoformat()) for day in days])
    return (
        df.filter(
            arrived_on(date.fromisoformat(batch_id.source) for batch_id in batch_ids)
        ),
        batch_ids,
    )
