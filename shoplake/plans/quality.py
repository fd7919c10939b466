"""Data quality queries: expectation suites on the lake tables, and profiling to help define them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.events import EVENT_SCHEMAS, LAKE_SCHEMAS
from shoplake.jobs.quality import backfill_history, quarantine
from shoplake.operators import profiling, quality
from shoplake.operators.expectations import standard_suites
from shoplake.operators.frames import union_by_name
from shoplake.session import new_work_folder
from shoplake.sources.lake import ParquetLake
from shoplake.sources.tables import read_table


def hourly_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate summary per suite and hour, cumulative within each arrival day."""
    return backfill_history(
        ParquetLake(spark, data_dir), new_work_folder(spark, "quality-history")
    )


def orders_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine order checks per arrival day."""
    return _daily_results(spark, data_dir, "orders_placed")


def shipments_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the seven shipment checks per arrival day."""
    return _daily_results(spark, data_dir, "orders_shipped")


def page_views_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the seven page view checks per arrival day."""
    return _daily_results(spark, data_dir, "page_views")


def unexpected_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unexpected values per suite, arrival day and column."""
    return union_by_name(
        quality.get_top_unexpected_values(read_table(spark, data_dir, table), suite)
        for table, suite in standard_suites().items()
    )


def custom_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every user-defined rule in ``suite_rules``."""
    return quality.evaluate_rules(
        read_table(spark, data_dir, "suite_rules"),
        ParquetLake(spark, data_dir).as_stored,
    )


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders into valid rows and rows that fail their suite, and return the quarantined rows."""
    work_dir = new_work_folder(spark, "quarantine")
    orders_df = read_table(spark, data_dir, "orders_placed")
    _, invalid_df = quarantine(
        orders_df,
        standard_suites()["orders_placed"],
        f"{work_dir}/clean",
        f"{work_dir}/faulty",
    )
    return invalid_df.drop("land_date")


def dlq_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's dead-letter records by field and error code."""
    return profiling.count_dead_letter_causes(read_table(spark, data_dir, "dlq"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving events to show how far back reports can still change."""
    return profiling.profile_late_arrivals(
        {
            schema.table: read_table(spark, data_dir, schema.table)
            for schema in EVENT_SCHEMAS
        }
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and ranges for every event column in the lake."""
    return profiling.profile_columns(
        {table: read_table(spark, data_dir, table) for table in LAKE_SCHEMAS}
    )


def _daily_results(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return quality.evaluate_suite_by_day(
        ParquetLake(spark, data_dir).as_stored(table), standard_suites()[table]
    )
