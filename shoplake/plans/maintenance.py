"""Maintenance queries: build the lake's derived tables the same way their daily jobs would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shoplake.functions.times import arrival_hour
from shoplake.jobs.maintenance import CurrentOrders, DailyVolume, arrival_days, compact
from shoplake.session import new_work_folder
from shoplake.sources.tables import read_table

_ORDER_BATCHES = 3


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders in three batches of arrival days and return the latest version of each order."""
    orders = read_table(spark, data_dir, "orders_placed")
    table = CurrentOrders(spark, new_work_folder(spark, "current-orders"))
    days = arrival_days(orders)
    for batch in range(_ORDER_BATCHES):
        table.merge(
            orders,
            days[
                batch
                * len(days)
                // _ORDER_BATCHES : (batch + 1)
                * len(days)
                // _ORDER_BATCHES
            ],
        )
    return table.read()


def merge_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest arrival day into the stored sales report and return each row with its change type."""
    orders = read_table(spark, data_dir, "orders_placed")
    report = DailyVolume(spark, new_work_folder(spark, "daily-volume"))
    days = arrival_days(orders)
    report.merge(orders, days[:-1])
    report.merge(orders, days[-1:])
    return report.read()


def compact_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact page views into a table partitioned by event date and return compaction statistics per date."""
    compacted = compact(
        read_table(spark, data_dir, "page_views"),
        new_work_folder(spark, "compacted-views"),
    )
    return compacted.groupBy("event_date").agg(
        F.sum("deliveries").alias("rows_in"),
        count("*").alias("rows_kept"),
        count_distinct(arrival_hour()).alias("source_hours"),
        F.max(arrival_hour()).alias("last_arrival"),
    )
