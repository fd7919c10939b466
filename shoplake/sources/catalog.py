"""Expose the lake's raw files as external tables in the Spark catalog, for SQL users and dashboard tools."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shoplake.events import LAKE_SCHEMAS
from shoplake.functions.times import ARRIVAL_COLUMNS, PARTITION_LEVELS
from shoplake.operators.frames import (
    UNWRAP_JSON_SQL,
    parse_wrapped_json_sql,
    union_by_name,
)
from shoplake.session import run_concurrently, get_shared_folder
from shoplake.sources.lake import (
    PARTITION_SCHEMA,
    RAW_LINE_EXPR,
    JsonLake,
    event_struct,
    field_value,
)
from shoplake.sources.storage import StoragePath

_ROOT_PROPERTY = "'shoplake.root'"


class CatalogLake(JsonLake):
    """A database of four partitioned tables over the lake's raw files.

    SQL columns use the payload field names, followed by ``year``, ``month``, ``day`` and ``hour``. An hourly
    partition becomes visible once ``refresh`` registers it. Spark's JSON tables would emit rows for arrays and
    malformed lines, so each table is a typed view over an external text table, ``<table>_lines``, and returns
    the same rows as ``JsonLake``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name.")
        # Use an absolute path because the catalog resolves relative locations against the warehouse directory.
        super().__init__(spark, StoragePath(spark, root).absolute())
        self.database = database

    @classmethod
    def registered(cls, spark: SparkSession, database: str) -> CatalogLake:
        """Return the lake already registered as ``database``."""
        dlq_table = cls(spark, ".", database)._lines_table("dlq")
        return cls(
            spark,
            spark.sql(f"SHOW TBLPROPERTIES {dlq_table} ({_ROOT_PROPERTY})")
            .first()
            .value,
            database,
        )

    def register(self) -> None:
        """Create the database and tables if they do not exist, and register all hourly partitions."""
        location = _quote_sql_string(f"{self.root}/_database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )
        run_concurrently(self.spark, self._create_table, LAKE_SCHEMAS)
        self.refresh()

    def refresh(self) -> None:
        """Register new hourly partitions. Their rows can be queried as soon as this returns."""
        run_concurrently(
            self.spark,
            self.spark.catalog.recoverPartitions,
            map(self._lines_table, LAKE_SCHEMAS),
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        columns = [field.lake_column for field in LAKE_SCHEMAS[name].fields]
        return self.spark.table(self.qualified(name)).toDF(*columns, *ARRIVAL_COLUMNS)

    def partitions(self) -> DataFrame:
        """List the hourly partitions currently registered for each table."""
        partitions_df = union_by_name(
            self.spark.sql(f"SHOW PARTITIONS {self._lines_table(name)}").withColumn(
                "table_name", lit(name)
            )
            for name in LAKE_SCHEMAS
        )
        partition_exprs = [
            f"str_to_map(partition, '/', '=')['{column}']"
            for column in PARTITION_LEVELS
        ]
        return partitions_df.selectExpr("table_name", *partition_exprs).toDF(
            "table_name", *ARRIVAL_COLUMNS
        )

    def partition_status(self) -> DataFrame:
        """Count rows with a non-null ``event_type`` per table and registered partition."""
        table_dfs = [
            self.table(name).select(
                lit(name).alias("table_name"), *ARRIVAL_COLUMNS, "event_type"
            )
            for name in LAKE_SCHEMAS
        ]
        by_partition = union_by_name([self.partitions(), *table_dfs]).groupBy(
            "table_name", *ARRIVAL_COLUMNS
        )
        return by_partition.agg(count("event_type").alias("tagged_rows"))

    def table_status(self) -> DataFrame:
        """Count each table's columns, registered partitions and rows with a non-null ``event_type``."""
        column_counts = (
            f"('{name}', {len(self.table(name).columns)})" for name in LAKE_SCHEMAS
        )
        column_counts_df = self.spark.sql(f"VALUES {', '.join(column_counts)}").toDF(
            "table_name", "column_count"
        )
        return (
            union_by_name([column_counts_df, self.partition_status()])
            .groupBy("table_name")
            .agg(
                F.max("column_count").alias("column_count"),
                count("tagged_rows").alias("partition_count"),
                coalesce(F.sum("tagged_rows"), lit(0)).alias("tagged_rows"),
            )
        )

    def _lines_table(self, name: str) -> str:
        return self.qualified(f"{name}_lines")

    def _create_table(self, name: str) -> None:
        schema = LAKE_SCHEMAS[name]
        folder = StoragePath(self.spark, self.root) / schema.topic
        folder.make_folder()
        partition_columns = ", ".join(PARTITION_LEVELS)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._lines_table(name)} (value string, {PARTITION_SCHEMA}) USING text"
            f" OPTIONS (lineSep '\\n') PARTITIONED BY ({partition_columns}) LOCATION {_quote_sql_string(folder.uri)}"
            f" TBLPROPERTIES ({_ROOT_PROPERTY} = {_quote_sql_string(self.root)})"
        )
        columns = ", ".join(
            f"{field_value(field)} AS `{field.name}`" for field in schema.fields
        )
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS
            SELECT {columns}, {partition_columns}
            FROM (SELECT {UNWRAP_JSON_SQL} AS event, {partition_columns}
                  FROM (SELECT {RAW_LINE_EXPR} AS payload, {partition_columns} FROM {self._lines_table(name)})
                  LATERAL VIEW explode(array({parse_wrapped_json_sql(event_struct(schema))})) once AS _parsed)
            WHERE event IS NOT NULL
        """)


@contextmanager
def trial_lake(spark: SparkSession) -> Iterator[CatalogLake]:
    """Yield a temporary lake in the shared folder, dropping its database and deleting its files on exit."""
    folder = StoragePath(spark, get_shared_folder(spark)).new_child("lake")
    lake = CatalogLake(spark, folder.uri, f"shoplake_{uuid.uuid4().hex}")
    try:
        yield lake
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS `{lake.database}` CASCADE")
        folder.discard()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
