"""Export reports as dated CSV files, ``<prefix>/<report>/<yyyyMMdd>.csv``, for file-based downstream tools."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructType

from shoplake.events import LAKE_SCHEMAS
from shoplake.operators import reports
from shoplake.session import try_run_concurrently
from shoplake.sources.lake import Lake
from shoplake.sources.outputs import read_csv_file, write_csv_file
from shoplake.sources.storage import StoragePath

Report = Callable[[Lake], DataFrame]

REPORTS: dict[str, Report] = {
    "order_volume_daily": lambda lake: reports.order_volume_daily(
        lake.table("orders_placed")
    ),
    "product_performance": lambda lake: reports.product_performance(
        lake.table("orders_placed")
    ),
    "customer_behavior": lambda lake: reports.customer_behavior(
        lake.table("orders_placed"), lake.table("page_views")
    ),
    "device_breakdown": lambda lake: reports.device_breakdown(lake.table("page_views")),
    "carrier_performance": lambda lake: reports.carrier_performance(
        lake.table("orders_shipped")
    ),
}


@dataclass(frozen=True)
class Export:
    """A handle to an exported report's CSV file."""

    spark: SparkSession
    report: str
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the exported file into a DataFrame."""
        return read_csv_file(self.spark, self.path, self.schema)

    def receipt(self) -> DataFrame:
        """Read the file back and return a single-row summary with its name, header and row count."""
        return self.read().select(
            lit(self.report).alias("report"),
            lit("/".join(self.path.split("/")[-2:])).alias("file_name"),
            lit(StoragePath(self.spark, self.path).first_line()).alias("header"),
            count("*").alias("data_rows"),
        )

    def figures(self) -> DataFrame:
        """Unpivot the file's numeric columns to long format, keyed by column name and the first two string columns."""
        string_cols = [
            field.name for field in self.schema if field.dataType == StringType()
        ]
        value_cols = [
            col(name).cast("double").alias(name)
            for name in self.schema.names
            if name not in string_cols
        ]
        group_1, group_2, *_ = [*map(col, string_cols), *[lit(None).cast("string")] * 2]
        id_cols = [
            lit(self.report).alias("report"),
            group_1.alias("group_1"),
            group_2.alias("group_2"),
        ]
        return self.read().unpivot(id_cols, value_cols, "measure", "figure")


def export(df: DataFrame, name: str, prefix: str, run_date: date) -> Export:
    """Write one report, overwriting any existing file for ``run_date``. Other dates are unaffected."""
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"{name!r} is not a valid report name.")
    path = write_csv_file(df, f"{prefix.rstrip('/')}/{name}", f"{run_date:%Y%m%d}.csv")
    return Export(df.sparkSession, name, path, df.schema)


def export_report(lake: Lake, name: str, prefix: str, run_date: date) -> Export:
    """Export one of the standard ``REPORTS``."""
    lake.refresh()
    return export(REPORTS[name](lake), name, prefix, run_date)


def export_sql(lake: Lake, name: str, sql: str, prefix: str, run_date: date) -> Export:
    """Register the four lake tables as temporary views and export the result of a custom SQL query."""
    lake.refresh()
    for table in LAKE_SCHEMAS:
        lake.for_sql(table).createOrReplaceTempView(table)
    return export(lake.spark.sql(sql), name, prefix, run_date)


def run_daily_exports(
    lake: Lake, prefix: str, run_date: date, queries: Mapping[str, Report] = REPORTS
) -> list[Export]:
    """Refresh partitions and export all reports. Failures are raised together after the other exports complete."""
    lake.refresh()
    futures = try_run_concurrently(
        lake.spark,
        lambda name: export(queries[name](lake), name, prefix, run_date),
        queries,
    )
    if failures := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise ExceptionGroup(
            f"Could not export {', '.join(failures)}.", list(failures.values())
        )
    return [future.result() for future in futures.values()]
