"""Report exports for dashboard tools. Each export writes a CSV file and returns the data read back from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.jobs.exports import export_report, export_sql, run_daily_exports
from shoplake.operators.frames import union_by_name
from shoplake.operators.reports import sanity_checks
from shoplake.session import new_work_folder
from shoplake.sources.lake import ParquetLake
from shoplake.sources.tables import read_tables

# Date used in export file names. It does not filter the report data.
RUN_DATE = date(2026, 6, 28)

HOURLY_ACTIVITY_REPORT = """
WITH arrivals AS (
    SELECT year, month, day, hour, 'order' AS kind, price * quantity AS amount FROM orders_placed
    UNION ALL SELECT year, month, day, hour, 'shipment', NULL FROM orders_shipped
    UNION ALL SELECT year, month, day, hour, 'view', NULL FROM page_views
    UNION ALL SELECT year, month, day, hour, 'dead letter', NULL FROM dlq
)
SELECT make_timestamp_ntz(int(year), int(month), int(day), int(hour), 0, 0) AS landed_hour,
       count_if(kind = 'order') AS orders,
       count_if(kind = 'shipment') AS shipments,
       count_if(kind = 'view') AS views,
       count_if(kind = 'dead letter') AS dead_letters,
       sum(amount) AS revenue
FROM arrivals
GROUP BY year, month, day, hour
ORDER BY landed_hour
"""


def export_order_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export order count, revenue and average price per event day and category."""
    return _export_and_read(spark, data_dir, "order_volume_daily")


def export_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 200 (product, category) pairs by revenue."""
    return _export_and_read(spark, data_dir, "product_performance")


def export_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 500 customers, with metrics over the many-to-many join of their orders and page views."""
    return _export_and_read(spark, data_dir, "customer_behavior")


def export_device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export page view, session and customer counts per device type."""
    return _export_and_read(spark, data_dir, "device_breakdown")


def export_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shipment and distinct order counts per carrier."""
    return _export_and_read(spark, data_dir, "carrier_performance")


def daily_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five reports, and return each file's name, header and record count."""
    exports = run_daily_exports(
        ParquetLake(spark, data_dir), new_work_folder(spark, "exports"), RUN_DATE
    )
    return union_by_name(export.receipt() for export in exports)


def custom_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a custom SQL report of table row counts and revenue per arrival hour."""
    lake = ParquetLake(spark, data_dir)
    prefix = new_work_folder(spark, "exports")
    return export_sql(
        lake, "hourly_activity", HOURLY_ACTIVITY_REPORT, prefix, RUN_DATE
    ).read()


def lake_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, a summary per category and page views per device to verify ingestion."""
    return sanity_checks(*read_tables(spark, data_dir, "orders_placed", "page_views"))


def _export_and_read(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return export_report(
        ParquetLake(spark, data_dir),
        report,
        new_work_folder(spark, "exports"),
        RUN_DATE,
    ).read()
